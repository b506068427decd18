import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from kerbline.functions import geometry, names, numbers, parsing


@pytest.fixture
def evaluate(spark):
    """Return a helper that loads inputs into column ``x`` and maps each to an expression's result."""

    def evaluate_expression(expression, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
        return {
            input_value: result
            for input_value, result in df.select("x", expression).collect()
        }

    return evaluate_expression


def test_parse_date_accepts_only_month_day_year(evaluate):
    cases = {"7/4/2019": date(2019, 7, 4), "02/29/2020": date(2020, 2, 29)}
    cases |= dict.fromkeys(
        ["02/29/2019", "13/1/2019", "7/4/19", "7/4/2019 ", "2019-07-04", None]
    )
    assert evaluate(parsing.parse_date("x"), cases) == cases


def test_minute_of_day_parses_valid_times(evaluate):
    cases = {"0:00": 0, "8:05": 485, "08:05": 485, "23:59": 1439}
    cases |= dict.fromkeys(["24:00", "8:5", "8:60", "8:05\n", ""])
    assert evaluate(parsing.minute_of_day("x"), cases) == cases


def test_parse_timestamp_accepts_one_format_without_time_zone(evaluate):
    cases = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    cases |= dict.fromkeys(["2024-03-10T02:30:00", "2024-03-10", "2024-02-30 02:30:00"])
    assert evaluate(parsing.parse_timestamp("x"), cases) == cases


def test_parse_integer_rounds_half_to_even(evaluate):
    cases = {"1.0": 1, "2.5": 2, "3.5": 4, "-1.5": -2, "2.500001": 3}
    cases |= dict.fromkeys(["two", "1e3", "99999999999"])
    assert evaluate(parsing.parse_integer("x", "int"), cases) == cases


def test_street_key_abbreviates_only_whole_word_suffixes(evaluate):
    cases = {
        " main   street ": "MAIN ST",
        "Él Camino Road": "ÉL CAMINO RD",
        "avenue": "AVE",
        "Avenue B": "AVENUE B",
        "Highroad": "HIGHROAD",
        "  ": None,
    }
    assert evaluate(names.street_key(col("x")), cases) == cases


def test_rounded_quotient_rounds_half_up(evaluate):
    cases = {1005: 1.01, 1004: 1.0, 2675: 2.68, 0: 0.0}
    quotient = numbers.rounded_quotient(col("x"), lit(1000), 2)
    assert evaluate(quotient, cases, "long") == cases


def test_format_decimal_avoids_scientific_notation(evaluate):
    cases = {
        -74.3: "-74.3",
        40.0: "40.0",
        1e-5: "0.00001",
        -1.25e-4: "-0.000125",
        -0.0: "0.0",
    }
    assert evaluate(numbers.format_decimal(col("x")), cases, "double") == cases


def test_valid_line_rejects_malformed_wkt_and_out_of_range_coordinates(evaluate):
    valid = [
        "linestring(0 0,1e-3 .5)",
        "MULTILINESTRING ((180 90, -180 -90), (1 1, 1 1))",
    ]
    invalid = [
        "LINESTRING (0 0)",
        "LINESTRING (0 0, 180.1 0)",
        "MULTILINESTRING (0 0, 1 1)",
    ]
    cases = {wkt: wkt for wkt in valid} | dict.fromkeys(invalid)
    assert evaluate(geometry.valid_line("x"), cases) == cases


def test_linestring_with_many_vertices_is_fully_parsed(evaluate):
    wkt = f"LINESTRING ({', '.join(f'{step / 1e5} 0' for step in range(100_001))})"
    assert evaluate(geometry.valid_line("x"), [wkt]) == {wkt: wkt}
    one_degree_miles = geometry.EARTH_RADIUS_MILES * math.pi / 180
    assert evaluate(geometry.length_miles("x"), [wkt])[wkt] == pytest.approx(
        one_degree_miles
    )


def test_multilinestring_length_excludes_gaps_between_parts(evaluate):
    wkt = "MULTILINESTRING ((0 0, 0 1), (5 5, 5 6))"
    two_degrees_miles = geometry.EARTH_RADIUS_MILES * math.pi / 90
    assert evaluate(geometry.length_miles("x"), [wkt])[wkt] == pytest.approx(
        two_degrees_miles
    )
