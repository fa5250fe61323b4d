"""Parquet source, read as a table of ``file_path``, ``row_no`` and the files' data columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tripmill.functions.parsing import parse_as
from tripmill.functions.sql_text import quoted
from tripmill.functions.values import nan_to_null
from tripmill.sources.source import (
    STRICT_TRIP_OPTIONS,
    ReadOptions,
    Source,
    get_block_id,
    add_block_offsets,
    filter_requested_files,
)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path``, adding each row's file path and index within that file."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.selectExpr(
        "_metadata.file_path AS file_path", "_metadata.row_index AS row_no", "*"
    )


def _cast_to_stored_type(
    input_type: DataType | None, target: StructField, tolerant: bool
) -> Column | None:
    """Cast a column to its stored type, or return ``None`` if ``input_type`` is incompatible."""
    column = F.col(quoted(target.name))
    match input_type, target.dataType:
        case (None | NullType()), _:
            return F.lit(None).cast(target.dataType)
        case StringType(), _:
            return parse_as(column, target.dataType, tolerant)
        case FractionalType(), IntegralType():
            return F.when(column % 1 == 0, column.try_cast(target.dataType))
        case (
            (NumericType(), NumericType() | StringType())
            | (TimestampType() | TimestampNTZType(), TimestampNTZType())
            | (BooleanType(), BooleanType())
        ):
            return column.cast(target.dataType)
    return None


def parquet_source(
    rows: DataFrame,
    wanted: DataFrame | None = None,
    reading: ReadOptions = STRICT_TRIP_OPTIONS,
) -> Source:
    """Build a source, validating the schema and counting the records in the ``wanted`` files."""

    def build_casts(input_types: dict[str, DataType]) -> dict[str, Column | None]:
        return {
            field.name: _cast_to_stored_type(
                input_types.get(field.name), field, reading.tolerant
            )
            for field in reading.schema
        }

    input_types = {
        field.name: field.dataType for field in rows.drop("file_path", "row_no").schema
    }
    columns = build_casts(input_types)
    if bad_schema := any(columns.get(name) is None for name in input_types):
        columns = build_casts({})
    block_counts = rows.groupBy("file_path", get_block_id("row_no").alias("block")).agg(
        F.count("*").alias("n")
    )
    blocks = add_block_offsets(filter_requested_files(block_counts, wanted))
    files = blocks.filter("block = first_block").selectExpr(
        "file_path",
        "string(NULL) AS failure",
        "n_records",
        f"{bad_schema} AS bad_schema",
    )
    records = nan_to_null(rows.withColumns(columns)).selectExpr(
        "file_path",
        "row_no AS place",
        f"struct({', '.join(map(quoted, columns))}) AS values",
    )
    block_offsets = blocks.select("file_path", "block", "first_no", "n")
    return Source.of("parquet", files, block_offsets, records, reading)
