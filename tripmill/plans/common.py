"""Input helpers shared by the batch jobs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from tripmill.functions.sql_text import numbers
from tripmill.functions.values import any_of
from tripmill.models.versions import sort_newest_first, filter_scorable_versions
from tripmill.operators.features import feature_rows
from tripmill.operators.subsets import MAX_SUBSETS, RowRange, Subsets, in_range
from tripmill.sources.tables import read_table
from tripmill.workspace import Workspace


def read_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips used for model training."""
    return read_table(spark, data_dir, "trips")


def holdout_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled trips used for model evaluation."""
    return read_table(spark, data_dir, "holdout_trips")


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored trips with their features."""
    return feature_rows(read_stored_trips(spark, data_dir))


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the holdout set as a whole, trimming outliers by its own quantiles."""
    return feature_rows(holdout_trips(spark, data_dir))


def create_seeded_workspace(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Workspace:
    """Create a workspace whose store is seeded with the trips in ``data_dir``."""
    return Workspace(spark, work_dir, history=read_stored_trips(spark, data_dir))


def get_latest_linear_version(spark: SparkSession, data_dir: str) -> Row | None:
    """Return the latest ``saved_models`` record that holds a complete linear model, if any."""
    return sort_newest_first(
        filter_scorable_versions(read_table(spark, data_dir, "saved_models"))
    ).first()


@dataclass(frozen=True)
class RequestedRanges:
    """Row ranges for a batch of training requests, exposed as subsets that can share scans."""

    request_ids: list[int]
    ranges: list[RowRange]

    @property
    def subsets(self) -> Subsets:
        return Subsets.of_ranges(self.ranges)

    def rows_of(self, trips_df: DataFrame) -> DataFrame:
        """Return the trips in any of the ranges. The filter is pushed down to the Parquet scan."""
        return trips_df.filter(
            any_of(in_range(*bounds) for bounds in dict.fromkeys(self.ranges))
        )

    def by_request(self, df: DataFrame) -> DataFrame:
        """Replace the ``subset`` column with a leading ``request_id`` column."""
        request_id_sql = f"{numbers(self.request_ids)}[subset] AS request_id"
        return df.selectExpr(request_id_sql, "*").drop("subset")


def iter_requested_ranges(
    spark: SparkSession, data_dir: str
) -> Iterator[RequestedRanges]:
    """Yield the row ranges of all training requests in batches of up to ``MAX_SUBSETS``."""
    requests_df = read_table(spark, data_dir, "train_requests")
    for batch in batched(requests_df.toLocalIterator(), MAX_SUBSETS):
        ranges = [(request.range_start, request.range_end) for request in batch]
        yield RequestedRanges([request.request_id for request in batch], ranges)
