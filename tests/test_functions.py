"""Test column expressions against plain Python results. All malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phenoloom.functions.codes import anchor_form, common_prefix
from phenoloom.functions.csv_text import csv_fields, table_name
from phenoloom.functions.dates import decades, readable_date
from phenoloom.functions.lines import decimal_number, format_tuple_line
from phenoloom.functions.numeric import probability
from phenoloom.functions.sampling import Split


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that applies a column function and maps each input value to its result."""

    def evaluate(column_fn, values, data_type="string"):
        df = table(f"value {data_type}", [(value,) for value in values])
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return evaluate


def test_readable_date_parses_only_ten_character_iso_prefix(apply):
    expected = {
        "2020-02-29": date(2020, 2, 29),
        "2020-02-29T25:61": date(2020, 2, 29),
        "2020-02-291": date(2020, 2, 29),
    } | dict.fromkeys(
        [
            "2021-02-29",
            "2020-2-9 00:00:00",
            " 2020-02-29",
            "2020",
            "29/02/2020",
            "",
            None,
        ]
    )
    assert apply(readable_date, expected) == expected


def test_decades_truncate_toward_zero_and_are_not_capped(apply):
    expected = {3649: 0, 3650: 1, -1: 0, -3650: -1, 109_500: 30, None: 0}
    assert apply(decades, expected, "int") == expected


def test_table_names(apply):
    expected = {
        "data/patients.csv": "patients",
        "data/patients": "patients",
        "data/lab-results.csv": "results",
        "data/patients.csv.gz": "gz",
        "data/visits (1).csv": "csv",
        "data/Visits_2.CSV": "CSV",
        "data/": "data/",
        "visits.csv\n": "visits.csv\n",
    }
    assert apply(table_name, expected) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé'), min_size=2, max_size=4), min_size=30, max_size=30
    )
)
def test_csv_fields_round_trips_csv_writer_output(apply, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply(csv_fields, lines) == dict(zip(lines, records, strict=True))


def test_csv_fields_returns_null_for_malformed_quoting(apply):
    lines = ['"open', 'a"b', '"a"b', 'a, "b"', '"a""']
    assert apply(csv_fields, lines) == dict.fromkeys(lines)


def test_decimal_number_parses_only_decimal_literals(apply):
    expected = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        ["", ".", "1e", "NaN", "Infinity", "1d", "0x10", "1 0", "\t1", "1\n"]
    )
    assert apply(decimal_number, expected) == expected


def test_anchor_forms(apply):
    expected = {"": "empty", "486": "code", "v58.61": "dotted", "e810-e819": "range"}
    expected |= dict.fromkeys(["V58", " 486", "486.", "48.6-49", "ffp"], "text")
    assert apply(anchor_form, expected) == expected


def test_common_prefix(apply):
    expected = {"480": "480", "488": "48", "580": ""}
    assert apply(lambda code: common_prefix(F.lit("480"), code), expected) == expected


def test_probability_saturates_without_overflow(apply):
    assert apply(probability, [-1e6, 0.0, 1e6], "double") == {
        -1e6: 0.0,
        0.0: 0.5,
        1e6: 1.0,
    }


def test_tuple_lines_are_unquoted_and_preserve_empty_and_null_fields(table):
    df = table(
        "name string, feature string, value double",
        [("Liver (a, b) ", "", 0.0), ("x", "AUC", None)],
    )
    lines = [line for (line,) in df.select(format_tuple_line(*df.columns)).collect()]
    assert lines == ["(Liver (a, b) ,,0.0)", "(x,AUC,null)"]


def test_splits_are_uniform_and_independent_across_seeds(spark):
    num_patients = 30_000
    split_a, split_b = Split(seed=1), Split(seed=2)
    conditions_by_rate = {
        0.1: split_a.held_out(),
        0.01: split_a.held_out() & split_b.held_out(),
        0.3: ~split_a.held_out() & (split_a.fold() == 2),
    }
    patients_df = spark.range(num_patients).select(
        F.col("id").cast("string").alias("patient_id")
    )
    for rate, count in zip(
        conditions_by_rate,
        patients_df.agg(*map(F.count_if, conditions_by_rate.values())).first(),
        strict=True,
    ):
        assert abs(count - num_patients * rate) < 4 * math.sqrt(
            num_patients * rate * (1 - rate)
        )


@pytest.mark.parametrize(
    "impossible", [{"test_percent": 100}, {"test_percent": -1}, {"folds": 1}]
)
def test_rejects_invalid_split_parameters(impossible):
    with pytest.raises(ValueError):
        Split(**impossible)
