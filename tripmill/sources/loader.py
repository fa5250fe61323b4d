"""Load request processing: each request appends a slice of one source to the store as a batch.

All pending requests are planned together. Batch sizes are derived from the files' record counts, so
one running total assigns ids to every batch. A large plan is then committed in several groups.
"""

import math
import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.functions.values import rounded_ratio
from tripmill.operators.duplicates import count_duplicates
from tripmill.operators.joins import salt_hot_keys
from tripmill.operators.ordering import running_totals
from tripmill.runtime import (
    SizedTable,
    checkpointed,
    run_in_parallel,
    measured,
    create_small_dataframe,
    utc_now,
)
from tripmill.sources.formats import FORMATS, open_landed
from tripmill.sources.source import FILE_KEYS, ReadOptions, Source
from tripmill.sources.store import Totals, TripStore
from tripmill.sources.tables import SCHEMAS, read_table

BATCH_SCHEMA = (
    f"{SCHEMAS['load_requests']}, status string, batch_id bigint, csv_total_size bigint,"
    " batch_size bigint, db_total_size bigint, batch_ratio double, num_duplicates bigint,"
    " elapsed_time_sec double"
)
ROWS_PER_COMMIT = 1 << 30
# Every commit rescans the sources, so very large loads use larger commits rather than more of them.
MAX_COMMITS = 32
# Files with more requests than this are salted, so their requests are validated in several tasks.
REQUESTS_PER_TASK = 1 << 20

_FILES_SCHEMA = "source_type string, file_path string, failure string, n_records bigint, bad_schema boolean"
_STATUS_SQL = f"""CASE
    WHEN source_type NOT IN {tuple(FORMATS)} THEN 'bad_type'
    WHEN failure IS NOT NULL THEN failure
    WHEN n_records IS NULL THEN 'not_found'
    WHEN n_records = 0 THEN 'empty_file'
    WHEN first_record >= end_record THEN 'empty_slice'
    WHEN bad_schema THEN 'bad_schema'
    ELSE 'ok' END"""

# Takes the requested ``file_path`` rows and returns their source, or None if there is none.
SourceOpener = Callable[[DataFrame], Source | None]


def batch_log(store: TripStore) -> DataFrame:
    """Return one record per processed request, including rejected requests.

    Requests are processed together, so ``elapsed_time_sec`` is prorated by each batch's row count.
    """
    return store.ledger.read("batches", BATCH_SCHEMA)


def _loaded_schema(store: TripStore) -> StructType:
    return StructType(
        [*StructType.fromDDL("request_id long, record_no long"), *store.stored_schema]
    )


def read_loaded_trips(store: TripStore) -> DataFrame:
    """Read the loaded trips, each with its request id and its position in the source."""
    return store.ledger.read("trips", _loaded_schema(store))


def process_load_requests(
    store: TripStore, requests: DataFrame, openers: Mapping[str, SourceOpener]
) -> None:
    """Process the requests that are not yet in the batch log, in ``request_id`` order.

    The rows and log records of a group of requests are committed atomically. An interrupted run
    keeps its committed groups and is safe to rerun.
    """
    start_time = time.monotonic()
    if len(store.ledger):
        requests = checkpointed(
            requests.join(batch_log(store), "request_id", "left_anti")
        )
        if requests.isEmpty():
            return
    totals, *sources = run_in_parallel(
        store.spark,
        store.totals,
        *(
            partial(
                opener,
                requests.filter(F.col("source_type") == name).select("file_path"),
            )
            for name, opener in openers.items()
        ),
    )
    source = Source.union(list(filter(None, sources))) if any(sources) else None
    files = (
        source.files
        if source
        else create_small_dataframe(store.spark, [], _FILES_SCHEMA)
    )
    plan = _plan_batches(requests, files, totals)
    n_rows = plan.figures["n_loaded"] or 0
    commit_size = max(ROWS_PER_COMMIT, math.ceil(n_rows / MAX_COMMITS))
    for offset in range(0, n_rows + 1, commit_size):
        group = plan.table.filter(
            F.col("rows_before").between(offset, offset + commit_size - 1)
        )
        _commit_batches(store, source, replace(plan, table=group), totals, start_time)
        totals = store.totals()
        start_time = time.monotonic()


def _commit_batches(
    store: TripStore,
    source: Source | None,
    batches: SizedTable,
    totals: Totals,
    start_time: float,
) -> None:
    if source:
        row_id_sql = "first_row_id + record_no - first_record AS row_id"
        accepted = batches.table.filter("status = 'ok'").select(
            *FILE_KEYS,
            "request_id",
            "batch_id",
            "first_row_id",
            "first_record",
            "end_record",
        )
        sliced_rows = source.cut(
            replace(batches, table=accepted),
            "request_id",
            "record_no",
            row_id_sql,
            "batch_id",
        )
        # Sort by row_id so that range reads can skip pages using Parquet statistics.
        rows = sliced_rows.sortWithinPartitions("row_id")
    else:
        rows = create_small_dataframe(store.spark, [], _loaded_schema(store))
    with store.appending(rows, totals) as (entry, written_df, n_written):
        duplicate_counts = count_duplicates(
            written_df, store.schema.names, ["request_id"]
        )
        seconds_per_row = (time.monotonic() - start_time) / max(n_written, 1)
        log_records = batches.table.join(duplicate_counts, "request_id", "left").select(
            *StructType.fromDDL(SCHEMAS["load_requests"]).names,
            "status",
            "batch_id",
            F.expr("if(status = 'ok', n_records, NULL) AS csv_total_size"),
            "batch_size",
            "db_total_size",
            F.when(F.expr("status = 'ok'"), batch_ratio()).alias("batch_ratio"),
            F.col("n_duplicates").alias("num_duplicates"),
            (F.zeroifnull("batch_size") * seconds_per_row).alias("elapsed_time_sec"),
        )
        entry.write("batches", log_records)


def load_from_landing(
    store: TripStore, data_dir: str, source_type: str | None = None
) -> None:
    """Process ``load_requests`` from the landing tables, optionally for one source type only."""
    requests = read_table(store.spark, data_dir, "load_requests")
    if source_type:
        requests = requests.filter(F.col("source_type") == source_type)
    opener = partial(
        open_landed, store.spark, data_dir, reading=ReadOptions(store.schema)
    )
    source_types = [source_type] if source_type else FORMATS
    process_load_requests(
        store, requests, {name: partial(opener, name) for name in source_types}
    )


def load_files(store: TripStore, source: Source, request_id: Column) -> None:
    """Append each source file as one batch. ``request_id`` is an expression over ``file_path``."""
    requests = source.files.select(
        request_id.cast("long").alias("request_id"),
        F.lit(utc_now().isoformat()).cast("timestamp_ntz").alias("requested_at"),
        *FILE_KEYS,
        F.expr("0L AS slice_start"),
        F.expr("bigint(NULL) AS slice_end"),
    )
    process_load_requests(store, checkpointed(requests), {"files": lambda _: source})


def batch_ratio() -> Column:
    """Return a batch's size as a percentage of the store's size just after the append."""
    return rounded_ratio("batch_size", "db_total_size", percent=True)


def _slice_position_sql(bound: str) -> str:
    """Build SQL resolving a slice bound to a record offset. Negative bounds count from the end."""
    return (
        f"if({bound} < 0, greatest(n_records + {bound}, 0), least({bound}, n_records))"
    )


def _plan_batches(requests: DataFrame, files: DataFrame, totals: Totals) -> SizedTable:
    """Assign each request a status and, if accepted, a record range, batch id and row ids."""
    requests, files = salt_hot_keys(
        requests, files, FILE_KEYS, "request_id", REQUESTS_PER_TASK
    )
    joined = requests.join(files, [*FILE_KEYS, "salt"], "left").drop("salt")
    validated = measured(
        joined.selectExpr(
            "*",
            f"{_slice_position_sql('slice_start')} AS first_record",
            f"{_slice_position_sql('slice_end')} AS end_record",
            f"{_STATUS_SQL} AS status",
            "if(status = 'ok', end_record - first_record, NULL) AS batch_size",
        ),
        n_loaded=F.sum("batch_size"),
    )
    sum_exprs = {
        "rows_before": F.col("batch_size"),
        "batches_before": F.expr("int(status = 'ok')"),
    }
    plan = running_totals(
        validated.table, "request_id", sum_exprs, n_rows=validated.n_rows
    ).selectExpr(
        "*",
        f"if(status = 'ok', {totals.next_batch_id}L + batches_before, NULL) AS batch_id",
        f"{totals.next_row_id}L + rows_before AS first_row_id",
        f"{totals.n_rows}L + rows_before + batch_size AS db_total_size",
    )
    return replace(validated, table=plan)
