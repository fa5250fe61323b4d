"""Tests for quoted multiline CSV records that span input split and Arrow batch boundaries."""

from tripmill.sources import csv_files


def test_multiline_records_are_reassembled_map_side(spark, tmp_path, monkeypatch):
    # Synthetic records. The last one has an unterminated quote.
    records = [f'{i},"a{"\n" * (i % 4)}""b""{"\nc" * (i % 9)}",d' for i in range(150)]
    records.append('open,"x\ny')
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_bytes("\r\n".join(records).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 701)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    original_running_totals = csv_files.running_totals
    window_row_counts = []

    def spy_running_totals(df, *args, **kwargs):
        window_row_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(csv_files, "running_totals", spy_running_totals)
    actual = sorted(csv_files.read_records(session, str(tmp_path)).collect())
    assert [row.line_text for row in actual] == records * 2
    assert max(window_row_counts) < 20
