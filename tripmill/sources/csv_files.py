"""Read CSV files as a DataFrame of ``file_path``, ``line_no`` and ``line_text``.

Each file has its own header, so columns are matched by name per file, which Spark's CSV
reader cannot do. Empty lines are skipped. Each line is one record, unless the files are read
with ``read_records``.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from tripmill.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NULL_MARKERS,
    split_csv_line,
    parse_as,
)
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import running_totals
from tripmill.runtime import (
    checkpointed,
    measured,
    ensure_min_parallelism,
    stage_as_parquet,
)
from tripmill.schema import TRIP_SCHEMA
from tripmill.sources.source import (
    STRICT_TRIP_OPTIONS,
    ReadOptions,
    Source,
    get_block_id,
    add_block_offsets,
    filter_requested_files,
)

# The low bits of a line number order lines within a file split; the high bits identify the split.
LINE_BITS = 33

_PARSE_ERROR_BY_TYPE = {
    LongType(): "bad_number",
    DoubleType(): "bad_number",
    TimestampNTZType(): "bad_timestamp",
}


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read the files at ``path`` in parallel, with increasing but non-consecutive line numbers."""
    return stage_as_parquet(_scan_lines(spark, path, line_end))


def _scan_lines(spark: SparkSession, path: str, line_end: str | None) -> DataFrame:
    # Only a file's last split can be shorter than the rest, so this ratio increases per split.
    split_id_sql = "least(_metadata.file_block_start div _metadata.file_block_length, shiftleft(1L, 29))"
    row_index_sql = f"monotonically_increasing_id() % shiftleft(1L, {LINE_BITS})"
    return spark.read.text(path, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file_path",
        f"shiftleft({split_id_sql}, {LINE_BITS}) + {row_index_sql} AS line_no",
        "value AS line_text",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files like ``read_lines``, with support for line breaks inside quoted fields.

    Files are still read in parallel. A running count of the lines with an odd number of quotes
    determines record boundaries, so quotes may only appear in or around a quoted field.
    A first pass computes that count at the start of each split. Lines are then merged within
    their partition, and only records that span a split or Arrow batch boundary are shuffled.
    """
    lines = _scan_lines(spark, path, "\n").selectExpr(
        "*",
        f"shiftright(line_no, {LINE_BITS}) AS split",
        """(octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 AS odd""",
    )
    split_keys = ["file_path", "split"]
    split_counts = measured(lines.groupBy(*split_keys).agg(F.sum("odd").alias("odd")))
    start_counts = running_totals(
        split_counts.table,
        "split",
        {"carried": F.col("odd")},
        ["file_path"],
        n_rows=split_counts.n_rows,
    )
    # The lookup has at most one row per split, and a broadcast join preserves line order.
    count_lookup = F.broadcast(
        start_counts.filter("carried > 0").select(*split_keys, "carried")
    )
    schema = "file_path string, line_no long, line_text string, broken_no long"
    lines_with_counts = lines.join(count_lookup, split_keys, "left").fillna(
        {"carried": 0}
    )
    fragments = stage_as_parquet(
        lines_with_counts.mapInArrow(_join_multiline_records, schema),
        compression="zstd",
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("line_no", "line_text"))
    ).line_text
    reassembled_df = (
        fragments.filter("broken_no IS NOT NULL")
        .groupBy("file_path", "broken_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_parts, "\n").alias("line_text"),
        )
    )
    records = fragments.filter("broken_no IS NULL").unionByName(reassembled_df)
    return records.select(
        "file_path", "line_no", F.rtrim("line_text", F.lit("\r")).alias("line_text")
    )


def _join_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge lines into records. Parts of one spanning splits or batches share a ``broken_no``."""
    last_split, running_count = None, 0
    for batch in filter(len, batches):
        paths = batch["file_path"]
        splits, quote_parity, carried_counts = (
            batch[name].to_numpy() for name in ("split", "odd", "carried")
        )
        is_new_file = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
        is_split_start = np.append(True, is_new_file | (splits[1:] != splits[:-1]))
        start_counts = carried_counts[is_split_start]
        counts_before = quote_parity.cumsum() - quote_parity
        if (paths[0].as_py(), splits[0]) == last_split:
            start_counts[0] = running_count
        counts_before += (start_counts - counts_before[is_split_start])[
            is_split_start.cumsum() - 1
        ]
        counts_after = counts_before + quote_parity
        last_split = (paths[-1].as_py(), splits[-1])
        running_count = counts_after[-1]

        start_indices = np.flatnonzero(is_split_start | (counts_before % 2 == 0))
        offsets = np.append(start_indices, len(batch)).astype(np.int32)
        is_complete = (counts_before[start_indices] % 2 == 0) & (
            counts_after[offsets[1:] - 1] % 2 == 0
        )
        record_lines = pa.ListArray.from_arrays(offsets, batch["line_text"])
        yield pa.record_batch(
            {
                "file_path": paths.take(start_indices),
                "line_no": batch["line_no"].take(start_indices),
                "line_text": pc.binary_join(
                    record_lines, pa.scalar("\n", batch["line_text"].type)
                ),
                "broken_no": pa.array(
                    counts_before[start_indices] // 2, mask=is_complete
                ),
            }
        )


@cache
def _fields() -> Column:
    return split_csv_line(F.col("line_text"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header_no``, column ``names`` and ``n_records`` of each file."""
    non_empty_line_no = "if(line_text != '', line_no, NULL)"
    return (
        lines.groupBy("file_path")
        .agg(
            F.expr(f"min({non_empty_line_no}) AS header_no"),
            F.expr(f"min_by(line_text, {non_empty_line_no}) AS line_text"),
            F.expr(f"greatest(count({non_empty_line_no}) - 1, 0) AS n_records"),
        )
        .select("file_path", "header_no", "n_records", _fields().alias("names"))
    )


def _parse_record_lines(
    lines: DataFrame, headers: DataFrame, *layout: str
) -> DataFrame:
    """Split data lines into ``fields`` and join the ``layout`` expressions from ``headers``."""
    layouts = headers.selectExpr("file_path", "header_no", *layout)
    non_empty_lines = ensure_min_parallelism(lines).filter("line_text != ''")
    joined_df = join_lookup(
        non_empty_lines, layouts, ["file_path"], spread_by="line_no"
    )
    return joined_df.filter("line_no > header_no").withColumn("fields", _fields())


def csv_source(
    lines: DataFrame,
    wanted: DataFrame | None = None,
    reading: ReadOptions = STRICT_TRIP_OPTIONS,
) -> Source:
    """Build a source for the ``wanted`` files, counting lines and mapping headers to the schema."""
    non_empty_line_no = "if(line_text != '', line_no, NULL)"
    block_counts = lines.groupBy(
        "file_path", get_block_id("line_no").alias("block")
    ).agg(
        F.expr(f"count({non_empty_line_no}) AS n"),
        F.expr(f"min_by(line_text, {non_empty_line_no}) AS line_text"),
    )
    first_line = F.expr("if(n > 0, struct(block, line_text), NULL)")
    blocks = add_block_offsets(
        filter_requested_files(block_counts, wanted), header=(F.min, first_line)
    )
    blocks = blocks.withColumn("names", split_csv_line(F.col("header.line_text")))
    expected_columns = F.lit(reading.schema.names)
    files = blocks.filter("block = first_block").select(
        "file_path",
        F.expr("string(NULL) AS failure"),
        F.expr("greatest(n_records - 1, 0) AS n_records"),
        (F.array_size(F.array_except("names", expected_columns)) > 0).alias(
            "bad_schema"
        ),
    )
    data_blocks = blocks.select(
        *("file_path", "block", F.expr("greatest(first_no - 1, 0) AS first_no")),
        F.expr("n - int(block = header.block) AS n"),
        F.transform(
            expected_columns,
            lambda name: F.array_position("names", name).cast("int") - 1,
        ).alias("places"),
    )
    rows = lines.filter("line_text != ''").selectExpr(
        "file_path", "line_no AS place", "line_text"
    )
    return Source.of("csv", files, data_blocks, rows, reading)


@cache
def _classify_parse_error() -> Column:
    """Return the error code for an unparseable ``raw_value`` or a wrong field count, else null."""
    raw_value = F.col("raw_value")
    field_count_error = F.expr(
        "CASE WHEN size(fields) < size(names) THEN 'too_few_fields'"
        " WHEN size(fields) > size(names) THEN 'too_many_fields' END"
    )
    error_expr = F.when(F.col("place") == 0, field_count_error).when(
        raw_value.isin(*NULL_MARKERS), None
    )
    for data_type, error_code in _PARSE_ERROR_BY_TYPE.items():
        column_names = [
            column.name for column in TRIP_SCHEMA if column.dataType == data_type
        ]
        parse_failed = (
            F.col("column_name").isin(column_names)
            & parse_as(raw_value, data_type).isNull()
        )
        error_expr = error_expr.when(parse_failed, error_code)
    return error_expr


def parse_errors(lines: DataFrame) -> DataFrame:
    """Return fields that fail to parse and records whose field count differs from the header's.

    Field count errors use ``*`` as the column name and the whole line as the value.
    """
    # Only the first of any columns with duplicate names is loaded, so only that one is validated.
    names_sql = "transform(names, (name, at) -> if(array_position(names, name) > at, name, NULL))"
    return (
        _parse_record_lines(lines, _extract_headers(lines), f"{names_sql} AS names")
        .selectExpr(
            "*", "posexplode(concat(array(line_text), fields)) AS (place, raw_value)"
        )
        .withColumn("column_name", F.expr("if(place = 0, '*', get(names, place - 1))"))
        .select(
            "file_path",
            "line_no",
            "column_name",
            _classify_parse_error().alias("problem"),
            "raw_value",
        )
        .filter("problem IS NOT NULL")
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest storage type for each column of each file, using all of its values."""
    headers = checkpointed(_extract_headers(lines))
    field = F.col("field")
    type_counts = (
        _parse_record_lines(lines, headers)
        .selectExpr("file_path", "posexplode_outer(fields) AS (place, field)")
        .filter(f"field NOT IN {NULL_MARKERS}")
        .groupBy("file_path", "place")
        .agg(
            F.count("*").alias("n_present"),
            F.count(
                F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
            ).alias("n_integers"),
            F.count_if(F.lower(field).isin("true", "false")).alias("n_booleans"),
            F.count_if(field.rlike(DECIMAL_PATTERN)).alias("n_numbers"),
        )
    )
    return (
        headers.selectExpr(
            "file_path", "n_records", "posexplode(names) AS (place, column_name)"
        )
        .join(type_counts, ["file_path", "place"], "left")
        .selectExpr(
            "file_path",
            "place + 1 AS column_no",
            "column_name",
            """CASE WHEN n_records = 0 THEN 'TEXT'
                    WHEN n_integers = n_records THEN 'INTEGER'
                    WHEN n_booleans = n_records THEN 'BOOLEAN'
                    WHEN n_numbers <=> n_present THEN 'REAL'
                    ELSE 'TEXT' END AS stored_type""",
            "n_records",
            "n_records - coalesce(n_present, 0) AS n_missing",
        )
    )
