"""Streaming ingestion of trips and files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.ordering import running_totals
from tripmill.runtime import checkpointed, run_in_parallel, ensure_min_parallelism
from tripmill.schema import STORED_SCHEMA, TRIP_SCHEMA
from tripmill.sources.json_files import parse_bodies, to_typed_records
from tripmill.sources.ledger import Ledger
from tripmill.sources.loader import batch_ratio
from tripmill.sources.source import FILE_ERROR_SQL
from tripmill.streaming.io import (
    read_parquet_stream,
    for_each_batch,
    read_table_stream,
    upsert_stream,
)
from tripmill.streaming.monitors import count_stream_duplicates
from tripmill.workspace import Workspace


def ingest_trips(workspace: Workspace, trips: DataFrame) -> DataFrame:
    """Append a stream of trips with preassigned ids to the store, and return its batch log.

    The log is derived from the store rather than the input, so it counts exactly what was stored.
    A late row changes the running totals of all later batches, so these are computed at read time.
    """
    store = workspace.store
    for_each_batch(
        trips, workspace.folder / "ingest", lambda df, _: store.add_new_rows(df)
    )
    stored = read_parquet_stream(
        workspace.spark, store.ledger.pattern("trips"), STORED_SCHEMA
    )
    batch_stats = count_stream_duplicates(stored, ["batch_id"]).toDF(
        "batch_id", "batch_size", "num_duplicates"
    )
    log = upsert_stream(
        batch_stats, workspace.folder / "batch_log", ["batch_id"], large_state=True
    )
    return (
        running_totals(log, "batch_id", {"rows_before": F.col("batch_size")})
        .withColumn("db_total_size", F.expr("rows_before + batch_size"))
        .withColumn("batch_ratio", batch_ratio())
        .select(
            "batch_id", "batch_size", "db_total_size", "batch_ratio", "num_duplicates"
        )
    )


def ingest_json_files(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Append the trips from a stream of JSON files to a table, and return the table.

    Invalid files are recorded, with the rejection reason, in the same ledger's ``refused`` table.
    """
    folder = workspace.folder / "arrived_files"
    ledger = Ledger(folder)

    def process_batch(bodies: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id in ledger:
            return
        parsed = checkpointed(parse_bodies(ensure_min_parallelism(bodies)))
        rejected_files = parsed.selectExpr(
            "file_path", f"{FILE_ERROR_SQL} AS reason"
        ).dropna()
        with ledger.append(micro_batch_id) as entry:
            run_in_parallel(
                workspace.spark,
                lambda: entry.write("trips", to_typed_records(parsed)),
                lambda: entry.write("refused", rejected_files),
            )

    for_each_batch(files, folder, process_batch)
    return ledger.read(
        "trips", f"file_path string, record_no bigint, {TRIP_SCHEMA.toDDL()}"
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Continuously append incoming trips to the store, and keep the batch log up to date."""
    return ingest_trips(
        Workspace(spark, work_dir), read_table_stream(spark, data_dir, "trips")
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each incoming JSON file exactly once, recording rejected files separately."""
    return ingest_json_files(
        Workspace(spark, work_dir), read_table_stream(spark, data_dir, "json_files")
    )
