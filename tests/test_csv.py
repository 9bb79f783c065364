"""Test CSV reading and writing. The malformed lines are synthetic test data."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabgrove.errors import MissingColumnsError
from tabgrove.functions.missing import NULL_MARKERS
from tabgrove.operators.relational import small_table
from tabgrove.queries import csv_files
from tabgrove.sources import csv_lines
from tabgrove.sources.csv_records import read_records
from tabgrove.sources.csv_tables import (
    read_csv,
    write_csv,
    write_split_csv,
    write_submission,
)
from tests.helpers import assert_rows, read_csv_folder, physical_plan

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def text_strategy(special_chars: str):
    return st.text(
        st.sampled_from(special_chars)
        | st.characters(codec="utf-8", exclude_characters="\r\n"),
        max_size=8,
    )


def format_csv_line(fields, quote_all: bool) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        lineterminator="",
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(fields)
    return buffer.getvalue()


@HYPOTHESIS_SETTINGS
@given(
    st.lists(text_strategy('",\\ \t\r#\0\ufeff\uffff'), min_size=60, max_size=80),
    st.booleans(),
)
def test_passenger_text_fields_are_preserved_regardless_of_parser(
    spark, values, quote_all
):
    values = [*values, *NULL_MARKERS]
    records = [
        [n, 1, text, text, 2.5, 0, "NA", text, 7, text, text]
        for n, text in enumerate(values)
    ]
    lines = [("test", format_csv_line(record, quote_all)) for record in records]
    classified_df = csv_lines.classify_lines(
        small_table(spark, lines, "split string, line_text string")
    )
    expected_texts = [None if text in NULL_MARKERS else text for text in values]
    expected = [
        (n, None, 1, text, text, 2.5, 0, None, text, 7.0, text, text)
        for n, text in enumerate(expected_texts)
    ]
    assert_rows(csv_lines.select_accepted_records(classified_df, keep=[]), expected)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(text_strategy('",\\ '), min_size=2, max_size=5),
        min_size=20,
        max_size=30,
    ),
    st.booleans(),
)
def test_split_fields_recovers_original_fields(spark, records, quote_all):
    lines_df = small_table(
        spark,
        enumerate(format_csv_line(record, quote_all) for record in records),
        "n int, line string",
    )
    actual = [
        fields
        for _, fields in sorted(
            lines_df.select("n", csv_lines.split_fields(col("line"))).collect()
        )
    ]
    assert actual == [
        [None if field in NULL_MARKERS else field for field in fields]
        for fields in records
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(text_strategy('",\\ \r\n\t#\0﻿'), st.floats(allow_nan=False)),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, values):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    df = small_table(
        spark,
        [(n, *pair) for n, pair in enumerate(values)],
        "n int, text string, number double",
    )
    write_csv(df, path)
    expected = [
        (n, None if text in NULL_MARKERS else text, number)
        for n, (text, number) in enumerate(values)
    ]
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == expected


def test_rejected_lines_report_first_applicable_reason(spark, awkward_tables):
    rejected_df = (
        csv_files.csv_quarantine(spark, awkward_tables)
        .filter("file_name = 'bad.csv'")
        .orderBy("line_no")
    )
    reasons = [row.reason for row in rejected_df.collect()]
    expected = [
        "field_count",
        "open_quote",
        "field_count",
        "field_count",
        *["bad_number"] * 9,
        "no_id",
    ]
    assert reasons == [*expected, "bad_label", "bad_label"]


def test_accepted_lines_preserve_text_fields(spark, awkward_tables):
    records_df = (
        csv_files.csv_scan(spark, awkward_tables)
        .filter("line_id IN (1, 3)")
        .drop("line_id", "split")
    )
    expected = [
        (1, 0, 3, 'Vel, Mr. "Bo", Jr', "male", 22.5, 0, 0, "007", 7.25, None, "S"),
        (2, 1, 3, "Ñandú, Mr. A", "male", None, 0, 0, " 7 ", None, None, None),
    ]
    assert_rows(records_df, expected)


def test_csv_scan_splits_each_line_once(spark, awkward_tables):
    assert (
        physical_plan(csv_files.csv_scan(spark, awkward_tables)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_blank_first_header_maps_to_first_key_and_columns_match_by_name(
    spark, tmp_path
):
    (tmp_path / "all.csv").write_text(",age,id\ntrain,NA,1\ntest,2.5,2\n")
    schema = StructType.fromDDL("age double, id int, split string")
    df = read_csv(spark, str(tmp_path / "all.csv"), schema, keys=["split", "id"])
    assert df.columns == ["split", "id", "age"]
    assert_rows(df, [("train", 1, None), ("test", 2, 2.5)])


def test_schema_inference_ignores_null_markers(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d\n1,1,1,\nNA,2.5,7d,NULL\n")
    types = dict(read_csv(spark, str(tmp_path / "t.csv")).dtypes)
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "string"}


def test_missing_key_error_includes_column_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a\n1\n")
    with pytest.raises(MissingColumnsError, match="id"):
        read_csv(spark, str(tmp_path / "t.csv"), keys=["id"])


def test_split_outputs_match_combined_output(spark, tmp_path):
    df = small_table(
        spark,
        [("a", 1, "train"), ("b", 1, "train")],
        "name string, passenger_id int, split string",
    )
    write_split_csv(
        df,
        f"{tmp_path}/all",
        {"train": f"{tmp_path}/train", "test": f"{tmp_path}/test"},
    )
    header, records = read_csv_folder(tmp_path / "all")
    assert header == ["split", "passenger_id", "name"]
    assert sorted(read_csv_folder(tmp_path / "train")[1]) == sorted(
        record[1:] for record in records
    )
    assert read_csv_folder(tmp_path / "test") == (["passenger_id", "name"], [])


def test_write_submission_overwrites_previous_output(spark, tmp_path):
    for predictions in ([(1, 0), (2, 1)], [(3, 1), (4, None)]):
        write_submission(
            small_table(spark, predictions, "passenger_id long, survived int"),
            f"{tmp_path}/out",
        )
    assert read_csv_folder(tmp_path / "out") == (
        ["PassengerId", "Survived"],
        [["3", "1"]],
    )


@pytest.mark.parametrize(("split_bytes", "batch_rows"), [(10**8, 10_000), (700, 7)])
def test_preserves_quoted_line_breaks_across_file_splits(
    spark, tmp_path, split_bytes, batch_rows
):
    rng, expected = random.Random(0), []
    for file_name, alphabet in (
        ("plain.csv", ["a"] * 60 + ["\n"]),
        ("wild.csv", ["a", "é", ",", '"', "\n", "\r\n"]),
    ):
        records = []
        for row_id in range(300):
            buffer = io.StringIO()
            csv.writer(buffer).writerow(
                [row_id, *("x" + "".join(rng.choices(alphabet, k=4)) for _ in range(2))]
            )
            records += [buffer.getvalue()[:-2]] + [
                f'{row_id},"cut off',
                "",
                "plain",
                '"x, y",z',
            ] * (row_id % 50 == 7)
        (tmp_path / file_name).write_bytes("\r\n".join(records).encode())
        expected += [(file_name, record) for record in records]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert (
        read_records(session, str(tmp_path))
        .orderBy("file_name", "place")
        .drop("place")
        .collect()
        == expected
    )


def test_large_file_without_multiline_records_is_read_in_multiple_partitions(
    spark, tmp_path
):
    (tmp_path / "large.csv").write_text(
        "id,name\n" + "".join(f'{row_id},"a, b"\n' for row_id in range(2000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    df = read_csv(session, str(tmp_path), line_breaks=False)
    assert df.rdd.getNumPartitions() > 4
    assert_rows(df, [(row_id, "a, b") for row_id in range(2000)])


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    write_csv(spark.range(2), f"{tmp_path}/out")
    (tmp_path / "out" / "notes.txt").write_text("by hand")
    write_csv(spark.range(7, 8), f"{tmp_path}/out/")
    assert_rows(read_csv(spark, f"{tmp_path}/out"), [(7,)])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert (backup_dir / "notes.txt").read_text() == "by hand"
    assert sorted(read_csv_folder(backup_dir)[1]) == [["0"], ["1"]]
