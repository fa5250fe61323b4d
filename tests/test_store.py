"""Tests for ledgers, the trip store and file ingestion. All trips are synthetic."""

import io
import json
import urllib.error
import urllib.request
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    MONDAY,
    add_parquet_file,
    assert_matches_sql_definition,
    crashing,
    get_physical_plan,
    make_random_trips,
    session_setting,
    make_trip,
    trips_to_pandas,
    create_trips_df,
    collect_sorted,
)
from tripmill.commands import add_data
from tripmill.errors import RequestRejectedError
from tripmill.plans import loading, preparation, profiling, versioning
from tripmill.reports import read_quality_reports
from tripmill.runtime import create_small_dataframe
from tripmill.schema import TRIP_COLUMNS
from tripmill.sources import loader
from tripmill.sources.feeds import http_get
from tripmill.sources.files import Folder
from tripmill.sources.formats import read_trips
from tripmill.sources.json_files import parse_bodies
from tripmill.sources.keyed_table import KeyedTable
from tripmill.sources.ledger import Ledger
from tripmill.sources.loader import batch_log
from tripmill.sources.store import Totals
from tripmill.workspace import Workspace

TRIPS = make_random_trips(300)


def collect_stored_trips(workspace: Workspace) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted(workspace.store.trips(), "row_id", *TRIP_COLUMNS)
    ]


def trips_to_tuples(trips: list[dict]) -> list[tuple]:
    return [tuple(trip[name] for name in TRIP_COLUMNS) for trip in trips]


def test_ledger_append_is_atomic_and_rejects_duplicate_keys(spark, tmp_path):
    ledger = Ledger(Folder(spark, tmp_path))
    with pytest.raises(KeyboardInterrupt), ledger.append("a/b") as entry:
        entry.write("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert "a/b" not in ledger and ledger.read("numbers", "id long").isEmpty()
    with ledger.append("a/b") as entry:
        entry.write("numbers", spark.range(2))
    with pytest.raises(OSError), ledger.append("a/b") as entry:
        entry.write("numbers", spark.range(9))
    assert collect_sorted(ledger.read("numbers", "id long")) == [(0,), (1,)]


def test_keyed_table_reads_only_updates_since_last_snapshot(spark, tmp_path):
    schema = StructType.fromDDL("key string, figure long")
    table = KeyedTable(Folder(spark, tmp_path), schema, ["key"], snapshot_every=2)
    expected = {}
    assert table.read().isEmpty()
    for update_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {"c": None}, {"a": 4}, {}]
    ):
        table.upsert(update_id, create_small_dataframe(spark, changes.items(), schema))
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert all("/000000000004/" in path for path in table.read().inputFiles())


def test_new_row_ids_continue_from_history(spark, tmp_path):
    trips_to_pandas(TRIPS[:3]).to_csv(tmp_path / "new.csv", index=False)
    workspace = Workspace(
        spark, history=create_trips_df(spark, [make_trip(5), make_trip(70, batch_id=8)])
    )
    record = add_data(workspace, str(tmp_path / "new.csv")).first()
    assert (record.batch_id, record.db_total_size, record.batch_ratio) == (9, 5, 60.0)
    assert workspace.store.totals() == Totals(
        n_rows=5, next_row_id=74, next_batch_id=10
    )
    range_df = workspace.store.row_range(70, 73)
    assert collect_sorted(range_df, "row_id") == [(70,), (71,), (72,)]
    assert "GreaterThanOrEqual(row_id,70), LessThan(row_id,73)" in get_physical_plan(
        range_df
    )


def test_store_rejects_mismatched_schema(spark):
    df = create_trips_df(spark, [make_trip()]).withColumnRenamed("vendor_id", "vendor")
    with pytest.raises(RequestRejectedError, match="bad_schema.*vendor_id"):
        Workspace(spark).store.add_new_rows(df)


def test_directory_slice_preserves_file_order_across_splits(spark, tmp_path):
    trips_to_pandas(TRIPS[:40]).to_csv(tmp_path / "1.csv.gz", index=False)
    trips_to_pandas(TRIPS[40:]).iloc[:, ::-1].to_csv(tmp_path / "2.csv", index=False)
    workspace = Workspace(spark)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        add_data(workspace, str(tmp_path), start=30, end=-5)
    assert collect_stored_trips(workspace) == trips_to_tuples(TRIPS[30:-5])


@pytest.mark.parametrize("layout", ["records", "dict"])
def test_loads_record_and_column_oriented_json(spark, tmp_path, layout):
    path = tmp_path / "trips.json"
    path.write_text(
        json.dumps(trips_to_pandas(TRIPS).to_dict(layout), default=str, indent=1)
    )
    workspace = Workspace(spark)
    add_data(workspace, str(path), start=-20, source_type="json")
    assert collect_stored_trips(workspace) == trips_to_tuples(TRIPS[-20:])


def test_json_numbers_are_parsed_from_literal_text(spark, tmp_path):
    durations = {
        "12345678.0": 12345678,
        '"12345678.0"': 12345678,
        "1e3": None,
        "NaN": None,
    }
    # The id resembles a key with a numeric value, which must not confuse the parser.
    records = (rf'{{"id": "a\": 1.50", "trip_duration": {text}}}' for text in durations)
    path = tmp_path / "trips.json"
    path.write_text(f"[{','.join(records)}]", encoding="utf-8-sig")
    actual = collect_sorted(
        read_trips(spark, str(path), "json"), "row_id", "id", "trip_duration"
    )
    assert actual == [
        (i, 'a": 1.50', seconds) for i, seconds in enumerate(durations.values())
    ]


def collect_parsed_records(spark, bodies: list[str]) -> list:
    df = create_small_dataframe(spark, enumerate(bodies), "file_path long, body string")
    return [
        records
        for _, records in collect_sorted(parse_bodies(df), "file_path", "records")
    ]


def test_json_parsing_ignores_whitespace(spark):
    numbers = {
        "trip_duration": "12345678.0",
        "passenger_count": "2.00",
        "vendor_id": "-1e0",
    }
    fields = {
        "id": r'"x\\\":1,\\"',
        "store_and_fwd_flag": '"' + r"\"" * 20_000 + '"',
        **numbers,
    }
    bodies = [
        f"[{{{','.join(f'{pad}"{key}"{pad}:{pad}{text}{pad}' for key, text in fields.items())}}}]"
        for pad in ("", " ", "\n\t ")
    ]
    [expected] = json.loads(bodies[0], parse_float=str)
    assert (
        collect_parsed_records(spark, bodies)
        == [[list(map(expected.get, TRIP_COLUMNS))]] * 3
    )


def test_json_validation_matches_python_parser(spark):
    def is_valid(body: str) -> bool:
        try:
            return bool(json.loads(body))
        except ValueError:
            return False

    suffixes = [
        "",
        " \n",
        ',"x":1',
        ',"value":[{"id":"b"}]',
        "}",
        "]",
        "]}",
        "}]",
        ",[]",
        ",{}",
        " 1",
    ]
    bodies = [
        prefix + suffix
        for prefix in ('[{"id":"a"}]', '{"id":{"0":"a"}}')
        for suffix in suffixes
    ]
    bodies += ['{"id":{1:"a"}}', '[{"vendor_id":01}]', '[{"vendor_id":1.}]']
    readable = [
        records is not None for records in collect_parsed_records(spark, bodies)
    ]
    assert readable == list(map(is_valid, bodies))


def test_json_index_keys_are_normalized_to_integers(spark):
    ids = {"1": "one", "-0": "zero", "-02": "007", "10": "ten"}
    body = json.dumps(
        {"id": ids, "vendor_id": {"01": 1, "000": 0, "-2": -2, "+10": 10}}
    )
    [records] = collect_parsed_records(spark, [body])
    expected = [["007", "-2"], ["zero", "0"], ["one", "1"], ["ten", "10"]]
    assert [record[:2] for record in records] == expected


def test_tolerant_mode_reads_multiline_fields_fractional_seconds_and_dates(
    spark, tmp_path
):
    records = [
        '"a\r\n\n""b"",\nc",2024-01-02,"x\ny"',
        "plain,2024-01-02T03:04:05.25,N",
        "",
    ] * 40
    path = tmp_path / "export.csv"
    path.write_bytes(
        "\r\n".join(["id,pickup_datetime,store_and_fwd_flag", *records]).encode()
    )
    workspace = Workspace(spark)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        add_data(workspace, str(path), tolerant=True)
    actual = collect_sorted(
        workspace.store.trips(), "row_id", "id", "pickup_datetime", "store_and_fwd_flag"
    )
    assert [row[1:] for row in actual] == 40 * [
        ('a\r\n\n"b",\nc', datetime(2024, 1, 2), "x\ny"),
        ("plain", datetime(2024, 1, 2, 3, 4, 5, 250_000), "N"),
    ]


def test_store_enforces_schema_of_first_batch(spark, tmp_path):
    path = str(tmp_path / "tips.csv")
    work_dir = str(tmp_path / "work")
    (tmp_path / "tips.csv").write_text(
        "tip,id,paid\n1.5,a, TRUE\n1.5,a,true\n1.5,a,yes"
    )
    log_df = add_data(
        Workspace(spark, work_dir), path, schema="id string, tip double, paid boolean"
    )
    assert log_df.first().num_duplicates == 1
    reopened = Workspace(spark, work_dir)
    add_data(reopened, path, end=1)
    assert collect_sorted(reopened.store.row_range(2)) == [
        (2, 0, "a", 1.5, None),
        (3, 1, "a", 1.5, True),
    ]
    for bad_schema in (
        "id string, tip long, paid boolean",
        "row_id long",
        "id array<int>",
    ):
        with pytest.raises(RequestRejectedError, match="bad_schema"):
            add_data(reopened, path, schema=bad_schema)


def test_extended_schema_loads_superset_of_trip_schema_rows(
    spark, medium_data, tmp_path
):
    loading.add_data(spark, medium_data, tmp_path)
    base_df = loader.read_loaded_trips(Workspace(spark, tmp_path).store).drop(
        "row_id", "batch_id"
    )
    extended_df = loading.ingest_with_schema(spark, medium_data)
    assert base_df.exceptAll(extended_df.select(*base_df.columns)).isEmpty()
    assert collect_sorted(extended_df.select("shared_ride").distinct()) == [
        (None,),
        (False,),
        (True,),
    ]
    sorted_rows = collect_sorted(extended_df, "request_id", "record_no", "row_id")
    assert [row_id for *_, row_id in sorted_rows] == list(range(len(sorted_rows)))


def test_crash_preserves_committed_groups(spark, odd_data, tmp_path, monkeypatch):
    monkeypatch.setattr(loader, "ROWS_PER_COMMIT", 20)
    with crashing(Folder, "rename", afterwards=True):
        loading.ingest_csv(spark, odd_data, tmp_path)
    n_committed = Workspace(spark, tmp_path).store.trips().count()
    resumed_df = loading.ingest_csv(spark, odd_data, tmp_path)
    assert 20 <= n_committed < resumed_df.count()
    assert_matches_sql_definition(resumed_df, "ingest_csv", odd_data)


def test_ingest_handles_too_many_slices_to_broadcast(spark, odd_data, monkeypatch):
    monkeypatch.setattr("tripmill.sources.source.SLICES_PER_TASK", 2)
    assert_matches_sql_definition(
        loading.ingest_csv(spark, odd_data), "ingest_csv", odd_data
    )


def test_parquet_columns_are_cast_to_store_schema(spark, tmp_path):
    dtypes = {
        "vendor_id": "int32",
        "passenger_count": "float64",
        "pickup_datetime": "str",
    }
    trips_to_pandas(TRIPS).astype(dtypes).to_parquet(
        tmp_path / "t.parquet", coerce_timestamps="us"
    )
    workspace = Workspace(spark)
    add_data(workspace, str(tmp_path / "t.parquet"), 10, 20, "parquet")
    assert collect_stored_trips(workspace) == trips_to_tuples(TRIPS[10:20])


@pytest.mark.parametrize(
    ("status", "content", "options"),
    [
        ("bad_type", "id\na", {"source_type": "xlsx"}),
        ("not_found", None, {}),
        ("unreadable", '[{"id": "a"}', {"source_type": "json"}),
        ("empty_file", "", {}),
        ("empty_slice", "id\na", {"start": 1}),
        ("bad_schema", "id,tip\na,1", {}),
        ("http_error", None, {"source_type": "api"}),
    ],
)
def test_rejected_load_is_logged_and_stores_no_rows(
    spark, tmp_path, status, content, options
):
    path = tmp_path / "source"
    workspace = Workspace(spark)
    if content is not None:
        path.write_text(content)
    with pytest.raises(RequestRejectedError, match=status):
        add_data(workspace, str(path), **options)
    assert collect_sorted(batch_log(workspace.store), "status", "batch_size") == [
        (status, None)
    ]
    assert workspace.store.trips().isEmpty()


def test_load_is_idempotent_only_with_same_request_id(spark, tmp_path):
    trips_to_pandas(TRIPS[:2]).to_csv(tmp_path / "t.csv", index=False)
    workspace = Workspace(spark)
    for request_id in (7, 7, None):
        add_data(workspace, str(tmp_path / "t.csv"), request_id=request_id)
    assert collect_sorted(
        batch_log(workspace.store), "request_id", "db_total_size"
    ) == [(7, 2), (8, 4)]


def test_ingest_resumes_after_crash(spark, odd_data, tmp_path):
    with crashing(Folder, "rename"):
        loading.ingest_csv(spark, odd_data, tmp_path)
    loading.ingest_csv(spark, odd_data, tmp_path)
    assert_matches_sql_definition(
        loading.ingest_csv(spark, odd_data, tmp_path), "ingest_csv", odd_data
    )


def test_quality_history_appends_one_report_per_new_batch(spark, tmp_path):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    for new_trips in (TRIPS[:100], TRIPS[100:], []):
        add_parquet_file(data_dir, "trips", new_trips)
        history_df = profiling.quality_history(spark, data_dir, work_dir)
    assert_matches_sql_definition(history_df, "quality_history", data_dir)
    assert (
        read_quality_reports(Workspace(spark, work_dir))
        .select("reported_at")
        .distinct()
        .count()
        == 2
    )


def test_register_model_versions_is_idempotent(spark, odd_data, tmp_path):
    versioning.register_model_versions(spark, odd_data, tmp_path)
    rerun_df = versioning.register_model_versions(spark, odd_data, tmp_path)
    assert_matches_sql_definition(rerun_df, "register_model_versions", odd_data)
    ledger = Workspace(spark, tmp_path).ledger("version_history")
    assert ledger.read("results", "candidate_id long").count() == 6


def test_feature_table_is_persisted_with_report_and_quarantined_rows(spark, tmp_path):
    data_dir = tmp_path / "data"
    workspace = Workspace(spark)
    for new_trips in (TRIPS[:50], [make_trip(999, pickup_latitude=91.0)]):
        add_parquet_file(data_dir, "trips", new_trips)
        preparation.build_features(spark, data_dir, workspace.folder.path)
    assert_matches_sql_definition(
        workspace.kept("features"), "build_features", data_dir
    )
    entry = workspace.ledger("features").newest()
    assert collect_sorted(entry.read("set_aside"), "row_id") == [(999,)]
    report = entry.read_json("report")
    assert (report["shape_before"], report["shape_after"]) == ([49, 11], [46, 24])
    assert report["removed_columns"] == ["trip_duration"]


def test_resolve_model_requires_exact_name_match(spark, odd_data):
    assert collect_sorted(
        versioning.resolve_model(spark, odd_data, "lr"), "version_id"
    ) == [(3,)]
    with pytest.raises(RequestRejectedError, match="no_model"):
        versioning.resolve_model(spark, odd_data, "ridge")


def test_each_feed_url_is_fetched_once(spark, tmp_path):
    two_trips = '[{"id": "a"}, {"id": "b"}]'
    responses = {
        "good": (200, two_trips),
        "gone": (404, two_trips),
        "html": (200, "<p>"),
    }
    request = {"requested_at": MONDAY, "source_type": "api", "slice_start": 0}
    urls = enumerate([*responses, "good"])
    add_parquet_file(
        tmp_path,
        "load_requests",
        (request | {"request_id": i, "file_path": url} for i, url in urls),
    )

    def fake_get(url: str) -> tuple[int, str]:
        (tmp_path / f"called-{url}").touch(exist_ok=False)
        return responses[url]

    fetched_df = loading.fetch_live_api(spark, tmp_path, get=fake_get)
    assert collect_sorted(fetched_df, "url", "status", "record_no", "id") == [
        ("gone", "http_error", None, None),
        ("good", "ok", 0, "a"),
        ("good", "ok", 1, "b"),
        ("html", "unreadable", None, None),
    ]


def test_http_get_returns_failures_instead_of_raising(monkeypatch):
    def fake_urlopen(url: str, timeout: float):
        if url.endswith("gone"):
            raise urllib.error.HTTPError(url, 410, "gone", None, None)
        if url.endswith("slow"):
            raise TimeoutError
        response = io.BytesIO("[]".encode("utf-8-sig"))
        response.status = 200
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    responses = [
        http_get(f"https://feed.invalid/{page}") for page in ("fine", "gone", "slow")
    ]
    assert responses == [(200, "[]"), (410, None), (None, None)]
    assert http_get("file:///trips.json") == (None, None)
