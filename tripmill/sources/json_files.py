"""JSON source, read as a table of ``file_path`` and ``body``.

A body is an array of records, or an object ``{column: {index: value}}`` with one record per
integer index. Each body is parsed within its partition, without a shuffle, so parsing also works on
streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.sql_text import text
from tripmill.functions.values import prevent_inlining
from tripmill.runtime import checkpointed, ensure_min_parallelism
from tripmill.sources.source import (
    BLOCK_BITS,
    FILE_ERROR_SQL,
    STRICT_TRIP_OPTIONS,
    ReadOptions,
    Source,
    filter_requested_files,
    cast_records,
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Captures everything up to the next unquoted numeric field value, and then that number.
_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+-?\d))*+:\s*+)({_NUMBER_PATTERN})'
)
# Matches an integer key written with spaces, a redundant sign or leading zeros.
_PADDED_INDEX_PATTERN = (
    r'"(?=[ +]|-?0|-?\d++ ) *+(?:-(?=0++\D)|\+|(-))?0*(\d+) *+"(?=\s*+:)'
)


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` as one row, stripping any byte order mark."""
    raw_df = spark.read.text(path, wholetext=True)
    body = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("body")
    return raw_df.select("_metadata.file_path", body)


def _parse_json_strict(body: Column, open_bracket: str, data_type: str) -> Column:
    """Parse the body as ``data_type``, returning null if any part of it does not conform.

    Spark's parser ignores content after the first value. To reject trailing content, the body must
    parse both as an object's field value and as the only element of an array.
    """
    # Quote numbers, or the parser would reformat the whole number 12345678.0 as 1.2345678E7.
    quoted_body = F.regexp_replace(body, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), quoted_body, F.lit("}")),
        f"value {data_type}, damage string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
    )
    element_type = "array<struct<>>" if open_bracket == "[" else "struct<>"
    as_array = F.from_json(
        F.concat(F.lit("["), "body", F.lit("]")), f"array<{element_type}>"
    )
    valid = F.filter(F.array(parsed), lambda result: result.damage.isNull())
    is_single_value = F.col("body").rlike(rf"\A\s*\{open_bracket}") & (
        F.array_size(as_array) == 1
    )
    return F.when(is_single_value, F.get(valid, 0).value)


@cache
def _parse_layouts() -> Column:
    normalized = F.regexp_replace("body", _PADDED_INDEX_PATTERN, '"$1$2"')
    return F.struct(
        _parse_json_strict(F.col("body"), "[", "array<map<string, string>>").alias(
            "by_record"
        ),
        _parse_json_strict(normalized, "{", "map<string, map<string, string>>").alias(
            "by_column"
        ),
    )


def _indexes_sql() -> str:
    """Build SQL for the column layout's sorted, distinct indexes, as ``number`` and ``text``."""
    keys_sql = "array_distinct(flatten(transform(map_values(by_column), series -> map_keys(series))))"
    index_sql = "struct(try_cast(key AS bigint) AS number, key AS text)"
    return f"sort_array(transform({keys_sql}, key -> {index_sql}))"


def _records_sql(column_names: Sequence[str]) -> str:
    """Build SQL converting either layout to one string array per record, or null if invalid."""
    record_fields = ", ".join(f"record[{text(name)}]" for name in column_names)
    # Zipping a series with the map of all indexes sorts it by index and fills gaps with nulls.
    aligned_series = ", ".join(f"""map_values(map_zip_with(
            map_from_arrays(indexes.text, indexes.number),
            coalesce(by_column[{text(name)}], map()),
            (index, number, value) -> value))""" for name in column_names)
    zipped_fields = ", ".join(f"record.`{i}`" for i in range(len(column_names)))
    return f"""CASE
        WHEN forall(by_record, record -> record IS NOT NULL)
            THEN transform(by_record, record -> array({record_fields}))
        WHEN forall(indexes, index -> index.number IS NOT NULL)
            THEN transform(arrays_zip({aligned_series}), record -> array({zipped_fields}))
        END"""


def _bad_schema_sql(column_names: Sequence[str]) -> str:
    """Build a SQL predicate that is true if the body has any column not in ``column_names``."""
    record_keys = "flatten(transform(by_record, record -> map_keys(record)))"
    expected = f"array({', '.join(map(text, column_names))})"
    return f"array_size(array_except(coalesce({record_keys}, map_keys(by_column)), {expected})) > 0"


def parse_bodies(
    bodies: DataFrame, reading: ReadOptions = STRICT_TRIP_OPTIONS
) -> DataFrame:
    """Parse bodies into ``Source.files`` rows, each with its ``records`` as string arrays.

    If ``bodies`` has a ``failure`` column, rows where it is set are not parsed.
    """
    if "failure" not in bodies.columns:
        bodies = bodies.withColumn("failure", F.expr("string(NULL)"))
    return (
        bodies.withColumn("body", F.expr("if(failure IS NULL, body, NULL)"))
        .select("file_path", "failure", F.inline(F.array(_parse_layouts())))
        .withColumn("indexes", F.expr(_indexes_sql()))
        .withColumn(
            "records", prevent_inlining(F.expr(_records_sql(reading.schema.names)))
        )
        .selectExpr(
            "file_path",
            "coalesce(failure, if(records IS NULL, 'unreadable', NULL)) AS failure",
            "bigint(array_size(records)) AS n_records",
            f"{_bad_schema_sql(reading.schema.names)} AS bad_schema",
            "records",
        )
    )


def _explode_records(parsed: DataFrame) -> DataFrame:
    valid_files = parsed.filter(f"{FILE_ERROR_SQL} IS NULL")
    return valid_files.selectExpr("file_path", "posexplode(records) AS (place, texts)")


def to_typed_records(parsed: DataFrame) -> DataFrame:
    """Convert the valid files from ``parse_bodies`` to typed trips, without a shuffle."""
    return cast_records(
        _explode_records(parsed),
        STRICT_TRIP_OPTIONS,
        "file_path",
        "bigint(place) AS record_no",
    )


def json_source(
    bodies: DataFrame,
    wanted: DataFrame | None = None,
    reading: ReadOptions = STRICT_TRIP_OPTIONS,
    source_type: str = "json",
) -> Source:
    """Build a source from the ``wanted`` files, checkpointed so that each is parsed only once."""
    parsed = checkpointed(
        parse_bodies(
            filter_requested_files(ensure_min_parallelism(bodies), wanted), reading
        )
    )
    blocks = parsed.filter("n_records > 0").selectExpr(
        "*", f"explode(sequence(0L, shiftright(n_records - 1, {BLOCK_BITS}))) AS block"
    )
    offset_sql = f"shiftleft(block, {BLOCK_BITS})"
    size_sql = f"least(n_records - {offset_sql}, {1 << BLOCK_BITS}) AS n"
    blocks = blocks.selectExpr(
        "file_path", "block", f"{offset_sql} AS first_no", size_sql
    )
    return Source.of(
        source_type, parsed.drop("records"), blocks, _explode_records(parsed), reading
    )
