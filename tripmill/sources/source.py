"""The common representation of all source formats, and slicing by record range.

A source initially only counts its records per block. Each slice then selects the blocks it
overlaps, so only those are shuffled and numbered, and only the selected records are cast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.functions.parsing import NULL_MARKERS, split_csv_line, parse_as
from tripmill.functions.values import prevent_inlining
from tripmill.operators.joins import BROADCAST_BYTES, join_ranges, salt_hot_keys
from tripmill.operators.ordering import running_totals
from tripmill.runtime import SizedTable, measured
from tripmill.schema import TRIP_SCHEMA

BLOCK_BITS = 10
# A block that overlaps more slices than this is salted across several tasks.
SLICES_PER_TASK = 1 << 13
# Each task numbers and casts about this many blocks, few enough to sort without spilling.
BLOCKS_PER_TASK = 1 << 8

# The error code for a file that cannot be loaded in full, or null if the file is valid.
FILE_ERROR_SQL = (
    "CASE WHEN failure IS NOT NULL THEN failure WHEN n_records = 0 THEN 'empty_file'"
    " WHEN bad_schema THEN 'bad_schema' END"
)
FILE_KEYS = ["source_type", "file_path"]

_BLOCK_KEYS = ["source_type", "origin", "block"]
_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


@dataclass(frozen=True)
class ReadOptions:
    """The schema to read. ``tolerant`` also accepts fractional seconds and date-only timestamps."""

    schema: StructType = TRIP_SCHEMA
    tolerant: bool = False


STRICT_TRIP_OPTIONS = ReadOptions()


@dataclass(frozen=True)
class Source:
    """A set of input files, held as three DataFrames that each have a ``source_type`` column.

    ``files`` has one row per ``file_path``, with ``failure`` (the read error, or null),
    ``n_records`` and ``bad_schema`` (whether there is a schema mismatch).

    ``rows`` has the raw records, keyed by ``origin``, ``block`` and ``place``. A record is a
    ``line_text``, an array of ``texts`` in schema order, or a struct of ``values``.

    ``blocks`` has each block's offset in a ``file_path``: its last ``n`` rows are the records
    starting at ``first_no``. For CSV lines it also has the column positions, as ``places``.
    """

    files: DataFrame
    blocks: DataFrame
    rows: DataFrame
    reading: ReadOptions

    @classmethod
    def of(
        cls,
        source_type: str,
        files: DataFrame,
        blocks: DataFrame,
        rows: DataFrame,
        reading: ReadOptions,
    ) -> "Source":
        """Build a source from tables with a ``file_path``, deriving row blocks from ``place``."""
        key_columns = {"source_type": F.lit(source_type), "origin": F.col("file_path")}
        rows = rows.withColumns(key_columns | {"block": get_block_id("place")}).drop(
            "file_path"
        )
        return cls(
            files.withColumns(key_columns).drop("origin"),
            blocks.withColumns(key_columns),
            rows,
            reading,
        )

    @classmethod
    def union(cls, sources: Sequence["Source"]) -> "Source":
        """Union sources of different types that share the same read options."""
        tables = zip(
            *((src.files, src.blocks, src.rows) for src in sources), strict=True
        )
        return cls(*(reduce(_union_by_name, dfs) for dfs in tables), sources[0].reading)

    def concatenated(self, source_type: str, path: str) -> "Source":
        """Concatenate one directory's files, in name order, into a single logical file ``path``."""
        # This unpartitioned window has one row per file, so it is no larger than the file listing.
        preceding = Window.orderBy("file_path").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset = F.coalesce(F.sum("n_records").over(preceding), F.lit(0)).alias("start")
        blocks = self.blocks.join(
            self.files.select("file_path", offset), "file_path"
        ).withColumns(
            {"file_path": F.lit(path), "first_no": F.expr("first_no + start")}
        )
        combined_file = self.files.agg(
            F.lit(source_type).alias("source_type"),
            F.lit(path).alias("file_path"),
            F.expr("min(failure) AS failure"),
            F.expr("coalesce(sum(n_records), 0) AS n_records"),
            F.expr("any(bad_schema) AS bad_schema"),
        )
        return replace(self, files=combined_file, blocks=blocks.drop("start"))

    def records(self) -> DataFrame:
        """Return ``file_path``, 0-based ``record_no`` and the typed columns for all valid files."""
        full_slices = self.files.filter(f"{FILE_ERROR_SQL} IS NULL").selectExpr(
            *FILE_KEYS, "0L AS first_record", "n_records AS end_record"
        )
        return self.cut(measured(full_slices), "file_path", "record_no")

    def cut(self, slices: SizedTable, *extra_exprs: str) -> DataFrame:
        """Return the typed records in ``[first_record, end_record)`` for non-empty slices.

        ``extra_exprs`` are SQL expressions to select, over the slice columns and ``record_no``.
        """
        # A block can overlap a slice if it starts inside it, or less than one block before it.
        lower_bound_sql = f"(first_record - {1 << BLOCK_BITS})"
        overlaps = measured(
            join_ranges(
                self.blocks,
                slices.table,
                FILE_KEYS,
                position="first_no",
                start=lower_bound_sql,
                end="end_record",
                spread_by=(
                    _column_list_sql(slices.table)
                    if slices.n_rows > SLICES_PER_TASK
                    else None
                ),
            ).filter("first_no + n > first_record")
        )
        can_broadcast = (
            overlaps.n_bytes <= BROADCAST_BYTES and slices.n_rows <= SLICES_PER_TASK
        )
        rank = F.row_number().over(
            Window.partitionBy(*_BLOCK_KEYS).orderBy(F.desc("place"))
        )
        rows = self._by_block(overlaps).withColumn("from_end", rank)
        if can_broadcast:
            joined = rows.join(F.broadcast(overlaps.table), _BLOCK_KEYS)
        elif slices.n_rows <= SLICES_PER_TASK or not _has_skewed_block(overlaps.table):
            joined = rows.join(overlaps.table, _BLOCK_KEYS)
        else:
            salted, rows = salt_hot_keys(
                overlaps.table,
                rows,
                _BLOCK_KEYS,
                _column_list_sql(slices.table),
                SLICES_PER_TASK,
            )
            joined = rows.join(salted, [*_BLOCK_KEYS, "salt"])
        numbered = joined.withColumn("record_no", F.expr("first_no + n - from_end"))
        in_slice_sql = (
            "from_end <= n AND record_no >= first_record AND record_no < end_record"
        )
        return cast_records(numbered.filter(in_slice_sql), self.reading, *extra_exprs)

    def _by_block(self, overlaps: SizedTable) -> DataFrame:
        """Repartition rows by block into bounded partitions, keeping at least ``overlaps`` blocks."""
        rows = self.rows
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        if 8 * overlaps.n_rows <= BROADCAST_BYTES:
            key_hash = F.xxhash64(*_BLOCK_KEYS).alias("_digest")
            block_hashes = F.broadcast(overlaps.table.select(key_hash))
            rows = (
                rows.select("*", key_hash)
                .join(block_hashes, "_digest", "left_semi")
                .drop("_digest")
            )
        n_partitions = parallelism * (
            1 + overlaps.n_rows // (parallelism * BLOCKS_PER_TASK)
        )
        # Omit ``source_type``: a window drops it from its keys when constant, forcing a reshuffle.
        return rows.repartition(n_partitions, "origin", "block")


def _has_skewed_block(overlaps: DataFrame) -> bool:
    return (
        not overlaps.groupBy(*_BLOCK_KEYS)
        .count()
        .filter(f"count > {SLICES_PER_TASK}")
        .isEmpty()
    )


def _column_list_sql(df: DataFrame) -> str:
    return ", ".join(df.columns)


def get_block_id(position_col: str) -> Column:
    return F.shiftright(F.col(position_col).cast("long"), BLOCK_BITS)


def add_block_offsets(block_counts: DataFrame, **file_aggs) -> DataFrame:
    """Add ``first_no``, the sum of ``n`` over the preceding blocks of the same ``file_path``.

    Also add each file's ``n_records`` and ``first_block``, and any per-file aggregates in
    ``file_aggs``, which are passed to ``running_totals``.
    """
    blocks = measured(block_counts)
    file_aggs |= {
        "n_records": (F.sum, F.col("n")),
        "first_block": (F.min, F.col("block")),
    }
    sum_exprs = {"first_no": F.col("n")}
    return running_totals(
        blocks.table, "block", sum_exprs, ["file_path"], file_aggs, n_rows=blocks.n_rows
    )


@cache
def _extract_line_fields() -> Column:
    """Extract the CSV fields indexed by ``places``. Missing fields and null markers become null."""

    def select_fields(fields: Column) -> Column:
        selected = F.transform("places", lambda index: F.get(fields, index))
        return F.transform(
            selected, lambda value: F.when(~value.isin(*NULL_MARKERS), value)
        )

    return F.transform(F.array(split_csv_line(F.col("line_text"))), select_fields)[0]


@cache
def _parse_fields(reading: ReadOptions) -> list[Column]:
    return [
        parse_as(F.col("texts")[i], field.dataType, reading.tolerant)
        for i, field in enumerate(reading.schema)
    ]


def cast_records(rows: DataFrame, reading: ReadOptions, *extra_exprs: str) -> DataFrame:
    """Select ``extra_exprs``, then the typed columns of records in the ``Source.rows`` format.

    Values that cannot be cast become null.
    """
    text_exprs = {"texts": F.col("texts"), "line_text": _extract_line_fields()}
    candidates = []
    if text_arrays := [
        expr for name, expr in text_exprs.items() if name in rows.columns
    ]:
        rows = rows.withColumn("texts", prevent_inlining(F.coalesce(*text_arrays)))
        candidates.append(_parse_fields(reading))
    if "values" in rows.columns:
        candidates.append([F.col("values")[name] for name in reading.schema.names])
    columns = (
        F.coalesce(*exprs).alias(name)
        for name, *exprs in zip(reading.schema.names, *candidates)
    )
    return rows.select(*map(F.expr, extra_exprs), *columns)


def filter_requested_files(files: DataFrame, requested: DataFrame | None) -> DataFrame:
    """Filter a table with few rows per file to the ``requested`` paths, if any are given."""
    return (
        files
        if requested is None
        else files.join(requested.distinct(), "file_path", "left_semi")
    )
