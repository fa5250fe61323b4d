"""Conversations with tool calls as canonical JSON, with built-in functions only."""

from tripmill.llm.chat.linking import link_tool_calls, transcripts

__all__ = ["link_tool_calls", "transcripts"]
