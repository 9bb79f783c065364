"""Tests for queries against hand-computed results, using synthetic passengers with nulls, ties and empty strings."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabgrove.queries.catalog import all_queries
from tabgrove.sources.tables import (
    FEED_SCHEMA,
    LINES_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
    VOTES_SCHEMA,
)
from tests.helpers import NAN, assert_rows

TRAIN = [
    (1, 1, 1, "O'Hara, Mrs. A", "female", 30.0, 1, 0, "T1", 80.0, "C5", "S"),
    (2, 1, 1, "OHara, Mr. B", "male", 40.0, 1, 0, "T1", 60.0, "", "S"),
    (3, 1, 1, "Lind, Miss. C", "female", 20.0, 0, 1, "T2", 30.0, "E1", "C"),
    (4, 0, 1, "Lind, Dr. D", "female", NAN, 1, 0, "", NAN, None, ""),
    (5, 0, 3, "Moss, Mr. E", "male", None, 0, 0, "T3", 5.0, None, None),
    (6, 1, None, None, "", 10.0, None, 0, None, 0.0, None, "C"),
]
TEST = [
    (7, 1, "Lind, Master. F", None, None, 2, 0, "T1", None, "C5", "Q"),
    (8, 3, "Moss, Mr. G", "male", None, 4, 2, "T3", None, None, None),
    (1, 1, None, None, None, 0, 0, "", None, None, None),
]
FEED = [
    *[
        (
            7,
            None,
            None,
            True,
            1,
            None,
            4,
            "A, Mx. B",
            "Male",
            1.0,
            0,
            0,
            "T",
            1.0,
            "Z1",
            "",
        )
    ]
    * 2,
    (5, None, None, None, 2, None, 4, "A, Ms. B", "", 1.0, 0, 0, "T", 1.0, "A1", None),
]
LINES = [
    "PassengerId,Age,Name,Fare",
    '1,NA,"A, B",2.5',
    '1,NA,"A, B",2.5',
    "",
    "2,3,,4",
    "3,4",
    '4,"x,y,z',
]
SCORES = [
    (1, 1, 0.5),
    (1, 0, 0.5),
    (1, None, 0.9),
    (1, 1, NAN),
    (2, 1, 0.4),
    (2, 0, 0.1),
    (2, 0, 0.1),
    (3, 1, 0.7),
]
VOTES = [(1, 1, 0.2), (1, 1, 0.2), (1, 1, 0.4), (1, 2, 0.7), (1, 3, NAN), (2, 1, None)]
IMPORTANCES = [
    ("b", 0.1, 0.2, 0.3, None, NAN),
    *[("a", 0.3, 0.2, 0.1, None, None)] * 2,
    ("", *[None] * 4, 0.5),
]

WOMEN = "Mrs/Ms/Miss"
OFFICIALS = "Dr/Military/Noble/Clergy"
PRIOR = 4 / 6

# Maps each query name to a filter predicate and the expected rows.
#
# After imputation, the ages are 10 20 25 30 40 and the fares are 0 5 30 60 70 80. With n values and q bins, the value
# at rank r is above every inner bin edge i where i (n - 1) / q < r. Ports C and S tie for the mode; C sorts first.
# Lind is the only family with a survival rate (1/2). The ticket survival rates are 1 for T1 and 0 for T3.
EXPECTED = {
    "derive_features": (
        "true",
        [
            (
                "train",
                1,
                1,
                1,
                "female",
                7,
                12,
                "S",
                "ABC",
                "Small",
                3,
                WOMEN,
                1,
                (PRIOR + 1) / 2,
                0.5,
            ),
            (
                "train",
                2,
                1,
                1,
                "male",
                9,
                7,
                "S",
                "M",
                "Small",
                3,
                "Mr",
                0,
                (PRIOR + 1) / 2,
                0.5,
            ),
            (
                "train",
                3,
                1,
                1,
                "female",
                2,
                5,
                "C",
                "DE",
                "Small",
                1,
                WOMEN,
                0,
                (PRIOR + 0.5) / 2,
                0.5,
            ),
            (
                "train",
                4,
                0,
                1,
                "female",
                4,
                10,
                "C",
                "M",
                "Small",
                None,
                OFFICIALS,
                0,
                (PRIOR + 0.5) / 2,
                0.5,
            ),
            (
                "train",
                5,
                0,
                3,
                "male",
                None,
                2,
                "C",
                "M",
                "Alone",
                2,
                "Mr",
                0,
                PRIOR / 2,
                0.5,
            ),
            (
                "train",
                6,
                1,
                None,
                None,
                0,
                0,
                "C",
                "M",
                None,
                None,
                None,
                0,
                PRIOR,
                0.0,
            ),
            (
                "test",
                7,
                None,
                1,
                None,
                None,
                None,
                "Q",
                "ABC",
                "Small",
                3,
                "Master",
                0,
                0.75,
                1.0,
            ),
            (
                "test",
                8,
                None,
                3,
                "male",
                None,
                None,
                "C",
                "M",
                "Large",
                2,
                "Mr",
                0,
                PRIOR / 2,
                0.5,
            ),
            (
                "test",
                1,
                None,
                1,
                None,
                None,
                None,
                "C",
                "M",
                "Alone",
                None,
                None,
                0,
                PRIOR,
                0.0,
            ),
        ],
    ),
    "matrix_columns": (
        "column_no < 6 OR column_no > 16",
        [
            (0, "pclass", 0.2, 0.4),
            (1, "age", 2.0, 2**0.5),
            (2, "fare", 2.5, (35 / 12) ** 0.5),
            (3, "sex_female", 0.5, 0.5),
            (4, "sex_male", 1 / 3, 2**0.5 / 3),
            (5, "sex_nan", 1 / 6, 5**0.5 / 6),
            (17, "family_size_group_nan", 1 / 6, 5**0.5 / 6),
            (18, "ticket_frequency", 2.25, 11**0.5 / 4),
            (19, "is_married", 1 / 6, 5**0.5 / 6),
            (20, "survival_rate", 23 / 36, 38**0.5 / 36),
            (21, "survival_rate_na", 5 / 12, 5**0.5 / 12),
        ],
    ),
    "staged_run_restart": (
        "true",
        [
            ("interim/all_clean", 9, 8, 13, 4),
            ("interim/train_clean", 6, 6, 12, 4),
            ("interim/test_clean", 3, 3, 12, 0),
            ("processed/X_train", 6, 6, 23, None),
            ("processed/X_test", 3, 3, 23, None),
            ("processed/y_train", 6, 6, 2, 4),
        ],
    ),
    "outcome_by_feature": (
        "feature IN ('sex', 'embarked')",
        [
            ("sex", "female", 3, 0, 2 / 3),
            ("sex", "male", 2, 1, 0.5),
            ("sex", None, 1, 2, 1.0),
            ("embarked", "C", 4, 2, 0.5),
            ("embarked", "Q", 0, 1, None),
            ("embarked", "S", 2, 0, 1.0),
        ],
    ),
    "null_profile": (
        "column_name IN ('survived', 'sex', 'age', 'cabin', 'embarked')",
        [
            *[
                ("train", "survived", 6, 0, 0),
                ("train", "sex", 6, 1, 1),
                ("train", "age", 6, 2, 1),
            ],
            *[("train", "cabin", 6, 4, None), ("train", "embarked", 6, 2, 0)],
            *[
                ("test", "survived", 3, 3, 3),
                ("test", "sex", 3, 2, 2),
                ("test", "age", 3, 3, 3),
            ],
            *[("test", "cabin", 3, 2, None), ("test", "embarked", 3, 2, 0)],
        ],
    ),
    "value_counts": (
        "column_name = 'embarked'",
        [
            ("embarked", *row)
            for row in [
                ("", 1, False),
                ("C", 2, True),
                ("Q", 1, False),
                ("S", 2, False),
            ]
        ],
    ),
    "group_statistics": (
        "true",
        [
            (1, 1, 0, 3, 2, 70.0, 70.0),
            (1, 0, 1, 1, 1, 30.0, 30.0),
            (3, 0, 0, 1, 1, 5.0, 5.0),
        ],
    ),
    "pivot_median": (
        "true",
        [("female", 25.0, None, None), ("male", 40.0, None, None)],
    ),
    "imputation_summary": (
        "true",
        [
            ("female", 1, 3, 1, 25.0, 25.0, 2 / 3),
            ("male", 1, 1, 0, 40.0, 40.0, 1.0),
            ("male", 3, 2, 0, None, None, 0),
        ],
    ),
    "unseen_categories": (
        "true",
        [
            ("pclass", "4", 2, 5),
            ("sex", "Male", 1, 7),
            ("deck", "Z", 1, 7),
            ("title", "Mx", 1, 7),
        ],
    ),
    "shared_keys": (
        "true",
        [
            *[("ticket", "T1", 2, 1), ("ticket", "T3", 1, 1), ("ticket", "", 1, 1)],
            *[("family", "Lind", 2, 1), ("family", "Moss", 1, 1)],
        ],
    ),
    "filter_groups": ("true", [("OHara", 2.0, 1.0), ("Lind", 2.0, 0.5)]),
    "semi_join_keys": ("true", [(1, 1, "T1"), (2, 1, "T1"), (4, 0, ""), (5, 0, "T3")]),
    "membership_flag": ("true", [(7, "T1", 1), (8, "T3", 1), (1, "", 1)]),
    "csv_type_inference": (
        "true",
        [
            ("a.csv", 0, "PassengerId", "bigint", 3, 0),
            ("a.csv", 1, "Age", "double", 3, 2),
            ("a.csv", 2, "Name", "string", 3, 1),
            ("a.csv", 3, "Fare", "double", 3, 0),
        ],
    ),
    "header_check": (
        "true",
        [("test", "a.csv", False, "Pclass,Sex,SibSp,Parch,Ticket,Cabin,Embarked", 7)],
    ),
    "csv_load_by_heading": (
        "line_id > 1",
        [
            (
                2,
                "test",
                "a.csv",
                1,
                None,
                None,
                "A, B",
                None,
                None,
                None,
                None,
                None,
                2.5,
                None,
                None,
            ),
            (
                4,
                "test",
                "a.csv",
                2,
                None,
                None,
                None,
                None,
                3.0,
                None,
                None,
                None,
                4.0,
                None,
                None,
            ),
        ],
    ),
    "threshold_accuracy": (
        "true",
        [(1, 1, 1, 1, 0, 0, 0.5), (1, 2, 0, 0, 2, 1, 2 / 3), (1, 3, 1, 0, 0, 0, 1.0)],
    ),
    # Fold 1 has a diagonal ROC curve and fold 2 has a perfect one. Fold 3 contains only one class.
    "mean_roc_band": (
        "point_no IN (0, 33, 99)",
        [
            (1, 0, 0, 2, 0, 0, 0, 0),
            (1, 33, 1 / 3, 2, 2 / 3, 1 / 3, 1 / 3, 1),
            (1, 99, 1, 2, 1, 0, 1, 1),
        ],
    ),
    "fold_ensemble": ("true", [(1, 2, 0.5), (2, 0, None)]),
    "ensemble_submission": ("true", [(1, 2, 0.5, 1), (2, 0, None, None)]),
    "unpivot_folds": (
        "feature <> 'b'",
        [(1, "a", 1, 0.3), (1, "a", 2, 0.2), (1, "a", 3, 0.1), (1, "", 5, 0.5)],
    ),
    "rank_by_mean": (
        "true",
        [(1, "", 1, 0.5, 1), (1, "a", 3, 0.2, 2), (1, "b", 3, 0.2, 3)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    fold_ddl = ", ".join(f"fold_{fold} double" for fold in range(1, 6))
    tables = {
        "passengers_train": (TRAIN, TRAIN_SCHEMA),
        "passengers_test": (TEST, TEST_SCHEMA),
        "passenger_feed": (FEED, FEED_SCHEMA),
        "manifest_lines": (
            [(n, "test", "a.csv", n + 1, line) for n, line in enumerate(LINES)],
            LINES_SCHEMA,
        ),
        "validation_scores": (
            [(1, *row) for row in SCORES],
            "run_id long, fold int, survived int, score double",
        ),
        "fold_votes": (
            [(key, fold, None, vote) for key, fold, vote in VOTES],
            VOTES_SCHEMA,
        ),
        "importance_log": (
            [(1, *row) for row in IMPORTANCES],
            f"experiment_id long, feature string, {fold_ddl}",
        ),
    }
    for name, (rows, schema) in tables.items():
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), data_dir / f"{name}.parquet"
        )

    def run_query(name):
        return (
            all_queries()[name](spark, str(data_dir)).where(EXPECTED[name][0]).toArrow()
        )

    with ThreadPoolExecutor(8) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(results, name):
    assert_rows(results[name].result(), EXPECTED[name][1])
