import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import add_parquet_file, make_random_trips, make_trip
from tripmill.schema import TRIP_COLUMNS

NAN = float("nan")
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The suite runs thousands of tiny jobs, so compilation dominates the runtime.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to check that wall-clock timestamps are unaffected by it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _make_edge_case_trips(seed: int) -> list[dict]:
    """Build random trips, one trip duplicated to fill a third of the rows, and edge cases."""
    edge_cases = [
        *({name: None} for name in TRIP_COLUMNS),
        dict.fromkeys(TRIP_COLUMNS),
        dict.fromkeys(TRIP_COLUMNS),
        *({"pickup_latitude": value} for value in (NAN, 0.0, -0.0, 90.0, 90.5)),
        *({"dropoff_longitude": value} for value in (NAN, -180.0, -181.0)),
        {"dropoff_longitude": -73.98, "dropoff_latitude": 40.75},
        *[{"pickup_latitude": 40.6413, "pickup_longitude": -73.7781}] * 6,
        *[{"dropoff_latitude": 40.6895, "dropoff_longitude": -74.1745}] * 2,
        *(
            {"trip_duration": value}
            for value in (-5, 0, 59, 60, 43200, 43201, 2_000_000)
        ),
        *({"passenger_count": value} for value in (-1, 0, 6, 7)),
        *({"store_and_fwd_flag": value} for value in ("", "n", "N ", "Y")),
        *({"id": value} for value in ("", "T", "t ", "é", "é", "x" * 3000)),
        # This time does not exist in New York: it falls in the DST gap.
        {"pickup_datetime": datetime(2024, 3, 10, 2, 30, 0, 120000)},
    ]
    rows = make_random_trips(240, seed)
    for i, overrides in enumerate([{}] * 140 + edge_cases):
        rows.append(make_trip(10**12 + 7 * i, batch_id=40 + i // 60, **overrides))
    return [*rows, make_trip(2**62, batch_id=2**40, vendor_id=3)]


def _write_edge_case_sources(folder: Path) -> None:
    """Write synthetic source files, several of them deliberately malformed."""
    header = ",".join(TRIP_COLUMNS)
    line = "a,1,2024-01-01 10:00:00,2024-03-10T02:30:00,2,-73.9,40.7,-7.39e1,.5,N,600"
    csv_files = {
        "plain.csv": [
            "",
            header,
            line,
            line,
            "",
            header,
            '"a,""b""", 2 , 2024-01-01 10:00:00 ,2023-02-29 10:00:00,1.0,"1,5",NaN,NA,1f, N ,1.5',
            ",+1,2024-01-01 24:00:00,2024-01-01,two,Infinity,5.,+4e-1,0x1,NA,9223372036854775808",
            "short,1",
            f"{line},surplus",
            '"' + 'x""' * 3000 + '",9223372036854775807',
        ],
        "reordered.csv": ['"trip_duration","id"', '"7","q"', "8,"],
        "foreign.csv": ["id,shared", "a,TRUE", "b,false"],
        "header.csv": [header],
        "blank.csv": [""],
    }
    json_files = {
        "records.json": '[{"id":"","vendor_id":"2","trip_duration":60.0},{},\n'
        '{"id":"NA","passenger_count":1.5,"pickup_latitude":"4e1","vendor_id":null}]',
        "columns.json": ' {"id":{"10":"ten","9":"nine"},"trip_duration":{"100":5,"9":"x"}}',
        "foreign.json": '[{"id":"a"},{"shared":null}]',
        "empty.json": "[]",
        "cut.json": '[{"id":"a"},{"id":"b"',
        "trailing.json": '[{"id":"a"}] and more',
        "mixed.json": '[{"id":"a"},1]',
        "error.json": '{"error":"gone"}',
    }
    responses = [("ok", 200, json_files["records.json"])]
    responses += [("html", 200, "<html>"), ("void", 200, None)]
    responses += [("failed", 500, json_files["records.json"]), ("silent", None, None)]
    add_parquet_file(
        folder,
        "csv_lines",
        (
            {"file_path": path, "line_no": 5 * i + 2, "line_text": text}
            for path, lines in csv_files.items()
            for i, text in reversed(list(enumerate(lines)))
        ),
    )
    add_parquet_file(
        folder,
        "json_files",
        ({"file_path": k, "body": v} for k, v in json_files.items()),
    )
    columns = ("url", "http_status", "body")
    add_parquet_file(
        folder,
        "api_responses",
        (dict(zip(columns, response)) for response in responses),
    )
    add_parquet_file(
        folder,
        "parquet_records",
        (
            row | {"file_path": "odd.parquet", "row_no": -row["row_id"]}
            for row in _make_edge_case_trips(2)[-60:]
        ),
    )
    sources = [(path, "csv") for path in csv_files] + [
        (path, "json") for path in json_files
    ]
    sources += [(url, "api") for url, _, _ in responses]
    sources += [("odd.parquet", "parquet"), ("plain.csv", "CSV"), ("plain.csv", "json")]
    slices = [(0, None), (1, 3), (-2, None), (0, -1), (-(2**63), 2**63 - 1)]
    slices += [(2, 2), (3, 1), (99, None)]
    requests = [(*source, *bounds) for bounds in slices for source in sources]
    columns = ("file_path", "source_type", "slice_start", "slice_end")
    add_parquet_file(
        folder,
        "load_requests",
        (
            {"request_id": 1000 - 3 * i, "requested_at": datetime(2024, 1, 1)}
            | dict(zip(columns, request))
            for i, request in enumerate(requests)
        ),
    )


def _write_edge_case_registry(folder: Path) -> None:
    """Write synthetic model registry records, including ties and terms that cannot be evaluated."""
    latitude = {
        "feature": "pickup_latitude",
        "fill_value": 40.7,
        "center": 40.75,
        "spread": 0.03,
    }
    terms = [
        latitude | {"weight": 0.5},
        latitude | {"feature": "dropoff_latitude", "fill_value": None, "weight": -0.1},
        latitude | {"feature": "pickup_longitude", "spread": 0.0, "weight": 1.0},
        latitude | {"feature": "dropoff_longitude", "weight": None},
        latitude | {"feature": "tip", "weight": 1.0},
        {"feature": "vendor_id", "category": 0, "weight": 0.25},
        {"feature": "vendor_id", "category": None, "weight": 9.0},
        {"feature": "passenger_count", "category": 2, "weight": -0.5},
        None,
    ]
    models = [
        (1, "LR", 9, None, 6.0, terms),
        (2, "Ridge", 9, None, 6.0, terms),
        (3, "lr", 1, None, 7.0, []),
        (4, "Lasso", 10, None, None, terms),
        (5, "RF", 2, 3, None, None),
        (6, "RF", 3, 0, None, None),
    ]
    columns = ("version_id", "family", "saved_at", "n_trees", "intercept", "terms")
    add_parquet_file(
        folder,
        "saved_models",
        (
            dict(zip(columns, (version, family, datetime(2024, 3, day, 2, 30), *rest)))
            | {"model_file": f"model-{version}", "recipe": "option1"}
            for version, family, day, *rest in models
        ),
    )
    errors = [[0.5, 0.5], [0.4, 0.6], [0.6], [], [0.1, None], [0.1, NAN], *[[0.7]] * 4]
    searches = [(2, "option1", errors), (2, "Option1", [[0.5]]), (4, "option1", [[]])]
    scores = [
        (*search, fold_mae)
        for *search, candidates in searches
        for fold_mae in candidates
    ]
    columns = ("version_id", "recipe", "fold_mae")
    add_parquet_file(
        folder,
        "search_scores",
        (
            {"candidate_id": 100 - i, "params": f'{{"no": {i}}}'}
            | dict(zip(columns, score))
            for i, score in enumerate([*scores, (77, "option1", [0.1])])
        ),
    )


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Create a small data directory of edge-case rows and return its path."""
    folder = tmp_path_factory.mktemp("odd")
    add_parquet_file(folder, "trips", _make_edge_case_trips(0)[::-1])
    holdout = [
        row | {"file_path": f"file-{row['batch_id']}"}
        for row in _make_edge_case_trips(1)
    ]
    add_parquet_file(
        folder,
        "holdout_trips",
        [*holdout, make_trip(-1, id=None, file_path="nothing-usable")],
    )
    ranges = [
        (0, None),
        (0, 300),
        (300, 10**12 + 1100),
        (0, 300),
        (6, 7),
        (50, 50),
        (90, 10),
    ]
    add_parquet_file(
        folder,
        "train_requests",
        (
            {"request_id": i, "model_type": "LR", "warm_start": False}
            | {"range_start": start, "range_end": end}
            for i, (start, end) in enumerate(ranges)
        ),
    )
    _write_edge_case_sources(folder)
    _write_edge_case_registry(folder)
    return str(folder)
