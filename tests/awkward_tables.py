"""Small test tables dense with edge cases. All passengers, tickets and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabgrove.sources.tables import (
    DELIVERIES_SCHEMA,
    FEED_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
)
from tests.helpers import NAN

SURNAMES = ["Hot"] * 6 + ["O'Tam-Vel", "OTamVel", "hot", " Hot", "St. Ives"]
SURNAMES += ["Ñandú", "D’Or", "", "?!", "𝔘rs", "x" * 5000]
TITLES = [
    "Mr",
    "Mr",
    "Mrs",
    "Miss",
    "Master",
    "mr",
    "the Countess",
    "Rev",
    "Prof",
    "nan",
    "a`b",
    "",
]
NAME_FORMS = ["{0}, {1}. Ann"] * 6 + ['{0}, {1}. "Bo" \\ Lee\r\nJr']
NAME_FORMS += ["{0},{1}. Cy", "{0}, {1} Di", "{0}", "{0}, Jr, {1}. E"]
TICKETS = ["BLOCK"] * 6 + [
    "007",
    "7",
    "7 ",
    "a/1",
    "A/1",
    "",
    "NA",
    'q"t',
    "～",
    "😀",
    None,
]
CABINS = [None] * 5 + [
    "",
    "A1",
    "C2 C4",
    " B3",
    "T",
    "E9  E10 ",
    "F G7",
    "c5",
    "H2",
    "😀1",
    "NULL",
]

TRAIN_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
RAW_FILES = {
    ("train", "good.csv"): [
        TRAIN_HEADER,
        '1,0,3,"Vel, Mr. ""Bo"", Jr",male,22.5,0,0,007,7.25,,S',
        '1,0,3,"Vel, Mr. ""Bo"", Jr",male,22.5,0,0,007,7.25,,S',
        '2,1,3,"Ñandú, Mr. A",male,NA,0,0," 7 ",nan,"N/A",""',
        '"3","1","3","Lee, Mr. \\","male","-1","0","0","""","0","c5","C"',
        "-9223372036854775808,1,1,Plain,female,,2147483647,1,None,010.50,😀1,n/a",
        f'4,0,2,"{"long, " * 4000}",female,30,0,0,T,1,T,Q',
        '5,0,2,5" by 6",female,31,0,0,T,1,T,Q',
    ],
    ("train", "bad.csv"): [
        TRAIN_HEADER,
        "",
        TRAIN_HEADER,
        " ",
        '6,0,3,"Cut, Mr. O',
        "7,0,3,Short,male,1,0,0,T,1,",
        "8,0,3,Long,male,1,0,0,T,1,,S,",
        "9,0,3,Words,male,ten,0,0,T,1,,S",
        "10,0,3,Exponent,male,1e1,0,0,T,1,,S",
        "11,0,3.0,Fraction,male,1,0,0,T,1,,S",
        "12,0,3,Padded,male, 1,0,0,T,1,,S",
        "13,0,3,Plus,male,1,+1,0,T,1.,,S",
        "14,0,2147483648,Wide,male,1,0,0,T,1,,S",
        f"15,0,3,Huge,male,{'9' * 400},0,0,T,1,,S",
        "16,0,3,Digits,male,٣,0,0,T,1,,S",
        "9223372036854775808,0,3,Wider,male,1,0,0,T,1,,S",
        "NULL,7,3,Nobody,male,1,0,0,T,1,,S",
        "17,2,3,Label,male,1,0,0,T,1,,S",
        "18,,3,Unlabelled,male,1,0,0,T,1,,S",
    ],
    ("test", "test.csv"): [
        TRAIN_HEADER.replace("Survived,", ""),
        '1,3,"Vel, Mrs. A",male,,0,0,007,,Z1,',
        '19,1,3,"Has, Mr. Label",male,1,0,0,T,1,,S',
        ",,,,,,,,,,",
        "x",
    ],
    ("test", "narrow.csv"): [
        'Name,"Age",sex,,PassengerId',
        "a,1,,2.5,3",
        "b,2,NA,-1,99999999999999999999",
    ],
    ("train", "only_header.csv"): [TRAIN_HEADER.lower()],
    ("train", "blank_first.csv"): ["", "1", "2"],
    ("train", "reordered.csv"): [
        "",
        'Fare,Note,"Name",Survived,Age,PassengerId,Age',
        '512,x,"Two\nLines, Mr. A",1,30,41,old',
        "dear,x,Word,1,30,42,1",
        'Fare,Note,"Name",Survived,Age,PassengerId,Age',
    ],
    ("test", "open_header.csv"): ['PassengerId,"Name', "43,Lost"],
    ("holdout", "third.csv"): [
        TRAIN_HEADER.replace("Survived,", ""),
        '44,3,"Two\nLines, Mr. B",male,,0,0,T,1,,S\r',
        "45,3",
    ],
}


def _generate_passenger(rng: random.Random, passenger_id: int) -> dict:
    name = rng.choice(NAME_FORMS).format(rng.choice(SURNAMES), rng.choice(TITLES))
    sex = rng.choice(["female"] * 5 + ["male"] * 5 + ["Male", "", None])
    return {
        "passenger_id": passenger_id,
        "survived": int(rng.random() < (0.8 if sex == "female" else 0.2)),
        "pclass": rng.choice([1, 1, 2, 2, 3, 3, 3, 10, None]),
        "full_name": rng.choice(
            [name] * 12 + [f"Solo{passenger_id}, Mr. A", None, "", "None"]
        ),
        "sex": sex,
        "age": rng.choice([rng.randrange(1, 160) / 2] * 16 + [None, NAN, -1.0]),
        "sibsp": rng.choice([0] * 6 + [1, 1, 2, 5, 10, -1, -3, 2**31 - 1, None]),
        "parch": rng.choice([0] * 6 + [1, 1, 2, None]),
        "ticket": rng.choice([*TICKETS, f"own{passenger_id}"]),
        "fare": rng.choice(
            [round(rng.expovariate(0.03), 1)] * 40 + [None, None, NAN, 0.0, 1e-9]
        ),
        "cabin": rng.choice(CABINS),
        "embarked": rng.choice(["S", "S", "C", "C", "Q", "", " ", None]),
    }


def _generate_feed(rng: random.Random) -> list[dict]:
    start = datetime(2024, 3, 1, tzinfo=UTC)
    records = []
    for record_id in range(150):
        recorded_at = start + timedelta(
            hours=6 * rng.randrange(12), microseconds=-rng.randrange(2)
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 200]), microseconds=rng.randrange(2)
        )
        record = _generate_passenger(
            rng, rng.choice([7, rng.randrange(40), 1000 + rng.randrange(60)])
        ) | {
            "record_id": record_id,
            "recorded_at": rng.choice([recorded_at] * 6 + [None]),
            "received_at": recorded_at + delay,
            "withdrawn": rng.choice([False, False, False, None, True]),
        }
        record |= rng.choice(
            [{}, {"survived": None}, {"survived": None, "pclass": 4}, {"embarked": "X"}]
        )
        records += [record] * rng.choice([1, 1, 1, 2, 5])
    return records


def _generate_deliveries(rng: random.Random, feed: list[dict]) -> list[dict]:
    delays = [timedelta(hours=hours) for hours in (0, 0, 1, 48, 100, 900)] + [
        timedelta(hours=48, microseconds=1)
    ]
    overrides = [{}, {}, {}, {"age": None}, {"recorded_at": None}]
    return [
        record
        | rng.choice(overrides)
        | {
            "delivery_id": key,
            "delivered_at": record["received_at"] + rng.choice(delays),
        }
        for key, record in zip(
            rng.sample(range(10_000), len(feed) + 40), feed + feed[:1] * 40
        )
    ]


def _generate_score(rng: random.Random) -> float | None:
    return rng.choice([rng.randrange(9) / 8] * 8 + [None, NAN])


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    lines = [
        (*file, line_no, text)
        for file, texts in RAW_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    scores = [
        (n % 90, 1, 1 + n % 3, rng.choice([0, 0, 1, 1, None]), _generate_score(rng))
        for n in range(150)
    ]
    scores += [(n, 2, 1, int(n >= 99), rng.uniform(-2, 2)) for n in range(140)]
    scores += [
        (1, 2, 2, 1, 0.5),
        (2, 2, 2, 0, 0.5),
        (1, 2, 3, 1, 0.1),
        (1, 3, 1, 0, 0.9),
        (1, 4, 1, None, 0.2),
    ]
    votes = [
        (
            rng.choice([0, n % 12, n % 12]),
            rng.randrange(1, 7),
            None,
            _generate_score(rng),
        )
        for n in range(300)
    ]
    votes += [(20, 1, 0.5, None), (20, 2, 0.5, NAN)] + [
        (21, fold, 0.5, 0.5) for fold in range(1, 6)
    ]
    votes += [(22, fold, None, p1) for fold in range(1, 6) for p1 in (0.0, -0.0, 1.0)]
    features = ["age", "Age", "a.b", "é", " ", "", "😀", "～"]
    importances = [
        (run, name, *(_generate_score(rng) for _ in range(5)))
        for run in (1, 2)
        for name in features
    ]
    importances += [(3, name, 0.0, 0.0, None, 0.0, NAN) for name in features] + [
        (4, "unfinished", *[None] * 5)
    ]

    def to_arrow_table(rows: list[tuple], **column_types: str) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows],
            pa.schema(column_types.items()),
        )

    tables = {
        "passengers_train": pa.Table.from_pylist(
            [_generate_passenger(rng, n) for n in [*range(240), 2**62, -5]],
            to_arrow_schema(TRAIN_SCHEMA),
        ),
        "passengers_test": pa.Table.from_pylist(
            [_generate_passenger(rng, n) for n in range(230, 330)]
            + [_generate_passenger(rng, 400) | {"sex": "other"}],
            to_arrow_schema(TEST_SCHEMA),
        ),
        "passenger_feed": pa.Table.from_pylist(
            feed := _generate_feed(rng), to_arrow_schema(FEED_SCHEMA)
        ),
        "feed_deliveries": pa.Table.from_pylist(
            _generate_deliveries(rng, feed), to_arrow_schema(DELIVERIES_SCHEMA)
        ),
        "manifest_lines": to_arrow_table(
            [(line_id, *line) for line_id, line in enumerate(lines)],
            line_id="int64",
            split="string",
            file_name="string",
            line_no="int32",
            line_text="string",
        ),
        "validation_scores": to_arrow_table(
            scores + scores[:9],
            passenger_id="int64",
            run_id="int64",
            fold="int32",
            survived="int32",
            score="double",
        ),
        "fold_votes": to_arrow_table(
            votes, passenger_id="int64", fold="int32", p0="double", p1="double"
        ),
        "importance_log": to_arrow_table(
            importances + importances[:5],
            experiment_id="int64",
            feature="string",
            **{f"fold_{fold}": "double" for fold in range(1, 6)},
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
