"""Session helpers: shared storage, checkpointing, small DataFrames and concurrent actions."""

import json
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tripmill/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with upper bounds on its size and any additional metrics in ``figures``."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict


def measured(df: DataFrame, **extra_metrics: Column) -> SizedTable:
    """Checkpoint ``df`` and collect aggregate metrics in the same pass, avoiding an extra job.

    The byte size is an overestimate: the length of the rows as text, plus 8 bytes per field.
    """
    n_bytes = F.sum(F.octet_length(F.struct("*").cast("string")) + 8 * len(df.columns))
    metric_exprs = extra_metrics | {"n_rows": F.count("*"), "n_bytes": n_bytes}
    aggregates = [expr.alias(name) for name, expr in metric_exprs.items()]
    observation_name = uuid.uuid4().hex
    observed_df = df.observe(observation_name, *aggregates)
    table = checkpointed(observed_df)
    # Read from the executed plan. An ``Observation`` would block on an event that can be dropped.
    observed_metrics = (
        observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    )
    if observed_metrics.isDefined():
        metrics = json.loads(observed_metrics.get().json())
    else:
        metrics = table.agg(*aggregates).first().asDict()
    return SizedTable(
        table, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def stage_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, for large results that benefit from column pruning."""
    path = new_folder(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up each query's shuffle files as soon as it finishes, while the context is active."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` while the context is active. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, ahead of expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local tuples, using Arrow to avoid a Python job per read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` above ``limit`` rows to avoid a driver OOM."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def prefetch_results(
    spark: SparkSession, actions: Iterable[Callable[[], object]], lookahead: int
) -> Iterator:
    """Yield the results of independent Spark actions in order, prefetching up to ``lookahead``."""
    with ThreadPoolExecutor(lookahead + 1) as pool:
        futures = deque()
        for action in actions:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            if len(futures) > lookahead:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    return list(prefetch_results(spark, actions, len(actions)))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the log tables."""
    return datetime.now(UTC).replace(tzinfo=None)
