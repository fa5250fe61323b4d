"""Readers for the four source formats, from a path or from a data directory's landing tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmill.errors import RequestRejectedError
from tripmill.runtime import checkpointed, create_small_dataframe, stage_as_parquet
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources.csv_files import csv_source, read_lines, read_records
from tripmill.sources.feeds import feed_source, fetch_responses
from tripmill.sources.files import Folder
from tripmill.sources.json_files import json_source, read_bodies
from tripmill.sources.parquet_files import parquet_source, read_rows
from tripmill.sources.source import (
    FILE_ERROR_SQL,
    STRICT_TRIP_OPTIONS,
    ReadOptions,
    Source,
)
from tripmill.sources.tables import read_table


@dataclass(frozen=True)
class SourceFormat:
    """``land`` reads a path into the ``landing_table`` schema; ``parse`` converts that to trips."""

    landing_table: str
    land: Callable[[SparkSession, str], DataFrame]
    parse: Callable[[DataFrame, DataFrame | None, ReadOptions], Source]


def _fetch_url(spark: SparkSession, url: str) -> DataFrame:
    return checkpointed(
        fetch_responses(create_small_dataframe(spark, [(url,)], "url string"))
    )


FORMATS = {
    "csv": SourceFormat("csv_lines", read_lines, csv_source),
    "json": SourceFormat("json_files", read_bodies, json_source),
    "api": SourceFormat("api_responses", _fetch_url, feed_source),
    "parquet": SourceFormat("parquet_records", read_rows, parquet_source),
}


def open_landed(
    spark: SparkSession,
    data_dir: str,
    source_type: str,
    wanted: DataFrame | None = None,
    reading: ReadOptions = STRICT_TRIP_OPTIONS,
) -> Source:
    """Open a format's landing table as a source, optionally filtered to the ``wanted`` files."""
    fmt = FORMATS[source_type]
    return fmt.parse(read_table(spark, data_dir, fmt.landing_table), wanted, reading)


def open_source(
    spark: SparkSession,
    path: str,
    source_type: str,
    reading: ReadOptions = STRICT_TRIP_OPTIONS,
) -> Source | None:
    """Open a file, directory or URL as one source. Return ``None`` if the path does not exist."""
    if source_type != "api" and not Folder(spark, path).exists():
        return None
    fmt = FORMATS[source_type]
    read_raw = read_records if source_type == "csv" and reading.tolerant else fmt.land
    return fmt.parse(read_raw(spark, path), None, reading).concatenated(
        source_type, path
    )


def read_trips(
    spark: SparkSession, path: str, source_type: str = "csv", tolerant: bool = False
) -> DataFrame:
    """Read all trips at ``path``, using each record's position as its ``row_id``."""
    if source_type not in FORMATS:
        raise RequestRejectedError(
            "bad_type", f"{source_type!r} is not one of {', '.join(FORMATS)}"
        )
    source = open_source(spark, path, source_type, ReadOptions(tolerant=tolerant))
    error_code = (
        source.files.selectExpr(FILE_ERROR_SQL).first()[0] if source else "not_found"
    )
    if error_code:
        raise RequestRejectedError(error_code, f"cannot read trips from {path}")
    return stage_as_parquet(
        source.records().selectExpr("record_no AS row_id", *TRIP_COLUMNS)
    )
