"""Tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.schema import NUMBERED_SCHEMA, STORED_SCHEMA

TERMS_TYPE = (
    "array<struct<feature: string, category: bigint, fill_value: double, center: double,"
    " spread: double, weight: double>>"
)

SCHEMAS: dict[str, StructType | str] = {
    "trips": STORED_SCHEMA,
    "holdout_trips": StructType(
        [*NUMBERED_SCHEMA, StructField("file_path", StringType())]
    ),
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "json_files": "file_path string, body string",
    "api_responses": "url string, http_status int, body string",
    "load_requests": (
        "request_id bigint, requested_at timestamp_ntz, file_path string, source_type string,"
        " slice_start bigint, slice_end bigint"
    ),
    "train_requests": (
        "request_id bigint, model_type string, warm_start boolean, range_start bigint,"
        " range_end bigint"
    ),
    "saved_models": (
        "version_id bigint, family string, saved_at timestamp_ntz, model_file string,"
        f" recipe string, n_trees int, intercept double, terms {TERMS_TYPE}"
    ),
    "search_scores": (
        "candidate_id bigint, version_id bigint, recipe string, params string,"
        " fold_mae array<double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the schema declared for ``name``, or infer it if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a data directory."""
    return read_with_schema(spark, table_path(data_dir, name), name)
