import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from tripmill.config import DEFAULT_RULES, TripRules
from tripmill.functions.clock import calendar_parts, is_in_hour_ranges
from tripmill.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, within_km
from tripmill.functions.parsing import split_csv_line, parse_as
from tripmill.functions.sql_text import interval_lookup_sql, number, numbers
from tripmill.functions.values import rounded_ratio
from tripmill.runtime import create_small_dataframe

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180


def evaluate_expression(spark, expression, rows, schema: str) -> list:
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_haversine_handles_meridians_date_line_and_antipodes(spark):
    endpoints = [
        (40, -74, 41, -74),
        (0, 179.5, 0, -179.5),
        (5, 5, 5, 5),
        (-82, -177, 82, 3),
    ]
    distance = haversine_km((F.col("a"), F.col("b")), (F.col("c"), F.col("d")))
    actual = evaluate_expression(
        spark,
        distance,
        [*endpoints, (None, 0, 0, 0)],
        "a float, b float, c float, d float",
    )
    assert actual[:-1] == pytest.approx(
        [KM_PER_DEGREE, KM_PER_DEGREE, 0, 180 * KM_PER_DEGREE]
    )
    assert actual[-1] is None


def test_within_km_uses_same_radius_north_and_east(spark):
    lat_offset = 2 / KM_PER_DEGREE
    lon_offset = 4 / KM_PER_DEGREE
    points = [(60 + lat_offset * factor, 0.0) for factor in (0.9999, 1.0001)]
    points += [(60.0, lon_offset * factor) for factor in (0.9999, 1.0001)]
    in_radius = within_km((F.col("lat"), F.col("lon")), (60.0, 0.0), 2.0)
    assert evaluate_expression(spark, in_radius, points, "lat double, lon double") == [
        True,
        False,
        True,
        False,
    ]


def test_grid_cells_include_south_and_west_edges(spark):
    cases = {(0, 0): 0, (0, 1): 1, (1, 0): 4, (1.99, 3.99): 7, (2, 0): -1, (0, 4): -1}
    cases |= {(-0.01, 1): -1, (math.nan, 1): -1, (None, 1): -1, (1e300, 1): -1}
    cell = grid_cell((F.col("lat"), F.col("lon")), (1.0, 2.0), (2.0, 4.0), (2, 4))
    assert evaluate_expression(spark, cell, cases, "lat double, lon double") == list(
        cases.values()
    )


def test_week_starts_on_monday_and_rush_hours_include_last_minute(spark):
    timestamps = [(datetime(2024, 1, 1, 9, 59, 59),), (datetime(2024, 3, 10, 2, 30),)]
    parts = F.struct(
        *calendar_parts("at").values(),
        is_in_hour_ranges("at", DEFAULT_RULES.rush_hours)
    )
    assert evaluate_expression(spark, parts, timestamps, "at timestamp_ntz") == [
        (0, 9, 1, True),
        (6, 2, 3, False),
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            LongType(),
            {" +7 ": 7, "-3.0": -3, str(2**63 - 1): 2**63 - 1},
            ["1.5", "1.00", "1e3", str(2**63), "", "٣", "7\n"],
        ),
        (
            DoubleType(),
            {".5": 0.5, "5.": 5.0, " -1E-2": -0.01},
            ["1f", "Infinity", "NaN", "1,5"],
        ),
        (
            TimestampNTZType(),
            {"2024-02-29T23:59:59 ": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2023-02-29 10:00:00",
                "2024-01-01 10:00:60",
                "2024",
                "2024-01-01 10:00:00Z",
            ],
        ),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, good, bad):
    rows = [(text,) for text in [*good, *bad]]
    actual = evaluate_expression(
        spark, parse_as(F.col("text"), data_type), rows, "text string"
    )
    assert actual == [*good.values(), *[None] * len(bad)]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a,"é \\', max_size=5), min_size=1, max_size=6), min_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_csv_line_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert (
        evaluate_expression(spark, split_csv_line(F.col("line")), lines, "line string")
        == records
    )


def test_ratios_round_half_up(spark):
    cases = {
        (3, 20000): 0.0002,
        (2, 531): 0.0038,
        (1, 3): 0.3333,
        (5, 5): 1.0,
        (0, 0): 0.0,
    }
    actual = evaluate_expression(
        spark, rounded_ratio("part", "whole"), cases, "part long, whole long"
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    "values", [[-(2**63), 2**63 - 1], [0.1 + 0.2, -math.inf, 5e-324, None], []]
)
def test_sql_literals_preserve_exact_values(spark, values):
    array, *scalars = (
        spark.range(1).selectExpr(numbers(values), *map(number, values)).first()
    )
    assert array == scalars == values


def test_interval_lookup_assigns_boundary_to_upper_interval(spark):
    interval = F.expr(interval_lookup_sql("x", [1, 3, 4], ["'a'", "'b'", "'c'", "'d'"]))
    assert (
        "".join(
            evaluate_expression(spark, interval, [(x,) for x in range(6)], "x long")
        )
        == "abbcdd"
    )


def test_rules_from_json_use_defaults_for_omitted_fields():
    rules = TripRules.from_json('{"max_passengers": 4, "airports": [[51.47, -0.45]]}')
    assert rules == TripRules(max_passengers=4, airports=((51.47, -0.45),))
