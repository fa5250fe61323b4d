"""Errors that callers are expected to handle."""


class RequestRejectedError(ValueError):
    """Raised when a request cannot be processed. ``reason`` is the status code used in the logs."""

    def __init__(self, reason: str, detail: str):
        super().__init__(reason, detail)
        self.reason = reason
        self.detail = detail

    def __str__(self) -> str:
        return f"{self.reason}: {self.detail}"
