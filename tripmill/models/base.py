"""The interface, types and error metrics shared by all model families."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.schema import LABEL
from tripmill.sources.files import Folder

Params = Mapping[str, Any]
# Maps (recipe name, grid index) to the mean absolute error on each fold.
FoldErrors = dict[tuple[str, int], list[float]]


class Model(Protocol):
    """A fitted recipe and estimator that predicts the label, ln(1 + seconds)."""

    kind: str

    @property
    def feature_names(self) -> Sequence[str]:
        """The names of the estimator's input features."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to feature rows or recoded trips that have a unique ``row_id``."""

    def save(self, folder: Folder) -> None:
        """Write ``model.json`` and any tables needed for inference to a new folder."""


class ErrorMetrics(NamedTuple):
    """The results of ``error_metrics``. RMSE and MAE are None if no rows were scored."""

    n_scored: int = 0
    rmse: float | None = None
    mae: float | None = None


def error_metrics(prediction: str = "prediction", label: str = LABEL) -> list[Column]:
    """Build the ``n_scored``, ``rmse`` and ``mae`` aggregates. Errors use the label's log scale."""
    return [
        F.expr("count(*) AS n_scored"),
        F.expr(f"sqrt(avg(pow({prediction} - {label}, 2))) AS rmse"),
        F.expr(f"avg(abs({prediction} - {label})) AS mae"),
    ]
