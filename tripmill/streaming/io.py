"""Structured Streaming sources and sinks.

Every sink processes all available files in one or more micro-batches and then stops. Its
checkpoint and state are stored in its folder, so rerunning it, on a schedule or after a failure,
neither loses nor duplicates rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripmill.sources.files import Folder
from tripmill.sources.keyed_table import KeyedTable
from tripmill.sources.tables import SCHEMAS, table_path

MAX_BYTES_PER_TRIGGER = 256 << 30

# State that grows with the row count must be stored on disk rather than on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path_pattern: str,
    schema: StructType | str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a directory, or in directories matching a glob, as a stream.

    Micro-batches are limited by size in bytes. Jobs whose results depend on micro-batch
    boundaries can set ``files_per_trigger`` to limit them by file count instead.
    """
    file_limit = {"maxFilesPerTrigger": files_per_trigger}
    rate_limit = (
        file_limit
        if files_per_trigger
        else {"maxBytesPerTrigger": MAX_BYTES_PER_TRIGGER}
    )
    reader = spark.readStream.schema(schema).options(**rate_limit)
    # By default, Spark would skip a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path_pattern)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the table ``name`` as a stream directly from ``data_dir``."""
    parent_dir, _, file_name = table_path(data_dir, name).rpartition("/")
    # Use a glob so that the path can be either a directory or a single file.
    return read_parquet_stream(
        spark, f"{parent_dir}/{{{file_name}}}", SCHEMAS[name], files_per_trigger
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _run_available_now(
    writer: DataStreamWriter, folder: Folder, settings: Mapping[str, str]
) -> None:
    writer = writer.option("checkpointLocation", (folder / "progress").path)
    # A query copies the session config at startup, so the override only needs to cover start().
    with _override_conf(folder.spark, settings):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID.

    The last micro-batch may be replayed after a failure.
    """
    _run_available_now(stream_df.writeStream.foreachBatch(process_batch), folder, {})


def append_stream(stream_df: DataFrame, folder: Folder) -> DataFrame:
    """Append the rows of a stream to a Parquet table, exactly once, and return the table."""
    path = (folder / "rows").path
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), folder, {}
    )
    return folder.spark.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    agg_df: DataFrame, folder: Folder, keys: Sequence[str], large_state: bool = False
) -> DataFrame:
    """Upsert a streaming aggregation into a keyed table and return the table.

    There is no watermark, so late data is never dropped. Set ``large_state`` to use the RocksDB
    state store for aggregations whose state grows with the number of rows rather than keys.
    """
    table = KeyedTable(folder, agg_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table:
            # Already upserted, but Spark only commits state if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    _run_available_now(writer, folder, ROCKSDB_STATE_CONF if large_state else {})
    return table.read()
