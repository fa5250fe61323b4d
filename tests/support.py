"""Shared helpers for building small test tables and comparing results."""

import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.definitions import load_sql_definition
from tripmill.runtime import create_small_dataframe
from tripmill.schema import STORED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from tripmill.sources.tables import SCHEMAS

MONDAY = datetime(2024, 1, 1, 12)
# The library infers the schema of landed Parquet records from the files; tests must declare it.
_PARQUET_RECORDS_SCHEMA = (
    StructType(list(TRIP_SCHEMA)).add("file_path", "string").add("row_no", "long")
)
TABLE_SCHEMAS = SCHEMAS | {"parquet_records": _PARQUET_RECORDS_SCHEMA}


def make_trip(row_id: int = 0, **overrides) -> dict:
    """Build a realistic synthetic trip in the stored schema, with optional field overrides."""
    return {
        "row_id": row_id,
        "batch_id": 0,
        "id": "t",
        "vendor_id": 1,
        "pickup_datetime": MONDAY,
        "dropoff_datetime": MONDAY + timedelta(minutes=10),
        "passenger_count": 1,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.96,
        "dropoff_latitude": 40.77,
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
    } | overrides


def make_random_trips(count: int, seed: int = 0, first_row_id: int = 0) -> list[dict]:
    """Generate synthetic trips whose duration grows with distance. Row IDs are non-contiguous."""
    rng = np.random.default_rng(seed)
    trips = []
    for i in range(count):
        pickup, dropoff = rng.normal((-73.97, 40.76), 0.03, (2, 2)).tolist()
        seconds = (
            120 + 15000 * np.hypot(*np.subtract(dropoff, pickup))
        ) * rng.lognormal(0, 0.1)
        trips.append(
            make_trip(
                first_row_id + 3 * i,
                batch_id=(first_row_id + 3 * i) // 150,
                id=f"t{seed}-{i}",
                vendor_id=int(rng.integers(1, 3)),
                pickup_datetime=MONDAY + timedelta(minutes=int(rng.integers(20_000))),
                passenger_count=int(rng.choice([0, 1, 2, 5], p=[0.05, 0.6, 0.25, 0.1])),
                pickup_longitude=pickup[0],
                pickup_latitude=pickup[1],
                dropoff_longitude=dropoff[0],
                dropoff_latitude=dropoff[1],
                trip_duration=int(seconds),
            )
        )
    return trips


def create_trips_df(spark: SparkSession, trips: Iterable[Mapping]) -> DataFrame:
    rows = ([trip[name] for name in STORED_SCHEMA.fieldNames()] for trip in trips)
    return create_small_dataframe(spark, rows, STORED_SCHEMA)


def trips_to_pandas(trips: Iterable[Mapping]) -> pd.DataFrame:
    """Convert trips to a pandas DataFrame with only the source file columns."""
    return pd.DataFrame(trips)[list(TRIP_COLUMNS)]


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    declared_schema = TABLE_SCHEMAS[table]
    schema = (
        StructType.fromDDL(declared_schema)
        if isinstance(declared_schema, str)
        else declared_schema
    )
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), table_dir / file_name
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def to_sorted_pandas(df: DataFrame, *sort_keys: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_keys), ignore_index=True)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def crashing(owner: object, name: str, afterwards: bool = False) -> Iterator[None]:
    """Inject a failure before the first call to ``owner.name``, or after it if ``afterwards``."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def expected_features(data_dir: str | Path, table: str = "trips") -> pd.DataFrame:
    """Compute features for a table or subquery with the reference SQL, ordered by ``row_id``."""
    features_sql = load_sql_definition("feature_rows", table, "NULL")
    query = f"SELECT * EXCLUDE (trip) FROM ({features_sql}) ORDER BY row_id"
    return connect_duckdb(data_dir).sql(query).df()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-8, 1e-8, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_matches_sql_definition(
    result_df: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that a job's result matches its SQL definition run in DuckDB."""
    assert_tables_equal(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(load_sql_definition(name)).to_arrow_table(),
    )
