"""Test column expressions against hand-computed values. Passenger names are fictional."""

import string

import pytest
from pyspark.sql.functions import col, lit

from tabgrove.errors import MissingColumnsError
from tabgrove.functions import numeric, passenger, text
from tabgrove.functions.columns import column, require_columns, deduplicate_names
from tabgrove.functions.missing import normalize_nulls
from tabgrove.operators.relational import small_table
from tests.helpers import NAN, assert_rows


@pytest.fixture
def evaluate(spark):
    def run(column_fn, values, data_type="string"):
        df = small_table(spark, enumerate(values), f"n int, value {data_type}")
        return [
            result
            for _, result in sorted(df.select("n", column_fn(col("value"))).collect())
        ]

    return run


@pytest.mark.parametrize(
    ("name", "surname", "title", "is_married"),
    [
        ("O'Neil-Roe, Mrs. Ann J. Lee", "ONeilRoe", "Mrs/Ms/Miss", 1),
        ("van Dorn, the Countess. of Ex", "van Dorn", "Mrs/Ms/Miss", 0),
        ("St. Ives, Jr, Dr. Al", "St Ives", "Jr", 0),
        ("Ash, Rev. Bo", "Ash", "Dr/Military/Noble/Clergy", 0),
        ("Ash, mrs. Bo", "Ash", "mrs", 0),
        ("Ash, Mrs Bo", "Ash", "Mrs Bo", 0),
        ("Ash,Mrs. Bo", "AshMrs Bo", None, 0),
        ("D’Or, ", "D’Or", "", 0),
        ("", "", None, 0),
        (None, None, None, 0),
    ],
)
def test_name_features(evaluate, name, surname, title, is_married):
    column_fns = (passenger.surname, passenger.title, passenger.is_married)
    assert [evaluate(column_fn, [name])[0] for column_fn in column_fns] == [
        surname,
        title,
        is_married,
    ]


def test_deck(evaluate):
    cabins = ["C85", "T", "E1", "F G73", "Z9", "c1", " A1", "😀1", "", None]
    assert evaluate(passenger.deck, cabins) == [
        "ABC",
        "ABC",
        "DE",
        "FG",
        "Z",
        "c",
        " ",
        "😀",
        "M",
        "M",
    ]


def test_family_size_label_and_group_differ_only_below_one(evaluate):
    sizes = [1, 2, 4, 5, 6, 7, None]
    labels = ["Alone", "Small", "Small", "Medium", "Medium", "Large", None]
    assert evaluate(passenger.family_size_label, [*sizes, 0], "int") == [
        *labels,
        "Small",
    ]
    assert evaluate(
        lambda size: passenger.family_size_group(size, lit(-1)), [*sizes, 0], "int"
    ) == [*labels, None]


def test_split_token_treats_separator_as_literal(evaluate):
    assert evaluate(
        lambda value: text.split_token(value, ".", 1), ["a.b.c", "abc", "a."]
    ) == ["b", None, ""]


def test_strips_only_ascii_punctuation(evaluate):
    assert evaluate(text.strip_punctuation, [f"a{string.punctuation} ¿—’"]) == ["a ¿—’"]


def test_prediction_threshold_is_inclusive(evaluate):
    assert evaluate(
        numeric.threshold_predict, [0.5, 0.49999999999, None], "double"
    ) == [1, 0, None]


@pytest.mark.parametrize(
    ("edges", "labels"), [([0, 1], ["a", "b"]), ([0, 2, 1], ["a", "b"]), ([0], [])]
)
def test_fixed_bins_rejects_invalid_edges(spark, edges, labels):
    with pytest.raises(ValueError, match="rising edges"):
        numeric.fixed_bins(lit(1), edges, labels)


def test_normalize_nulls_handles_special_characters_in_column_names(spark):
    df = small_table(spark, [(NAN, ""), (1.0, " ")], "`a.b` double, `c``d` string")
    assert_rows(
        normalize_nulls(df, ("",)).select(column("a.b"), column("c`d")),
        [(None, None), (1.0, " ")],
    )


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="age, sex") as exc_info:
        require_columns(spark.range(1), ["id", "age", "sex", "age"])
    assert exc_info.value.missing == ["age", "sex"]


def test_deduplicate_names_resolves_case_insensitive_collisions():
    assert deduplicate_names(["x_A", "x_a", "x_a", "id"], taken=["ID"]) == [
        "x_A",
        "x_a~2",
        "x_a~3",
        "id~2",
    ]
