"""Test the built-in queries and the corpus pipeline on sample tables, edge-case rows and empty tables."""

import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabgrove.llm import queries, steps
from tabgrove.operators import lookup
from tabgrove.sources.scratch import materialize_as_parquet
from tests.helpers import (
    assert_rows,
    connect_duckdb,
    to_pandas,
    pairwise_auc,
    physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    encode_texts,
    generate_text,
    words_of,
)

NATIVE_QUERIES = (
    queries.license_scan,
    queries.source_mix,
    queries.quality_rules,
    queries.url_filter,
)
PER_DOCUMENT_QUERIES = (
    *NATIVE_QUERIES[:3],
    queries.substring_dedup,
    queries.token_files,
    queries.quality_scores,
    queries.near_dedup,
)
ALL = (
    *PER_DOCUMENT_QUERIES,
    queries.url_filter,
    queries.top_k_search,
    queries.sequence_packing,
    corpus_pipeline.run,
)


def copy_tables(source_dir, target_dir, transform):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            transform(name, pq.read_table(f"{source_dir}/{name}.parquet")),
            f"{target_dir}/{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def results(spark, small_tables, tmp_path_factory):
    """Map each query to a future of its results on sample and empty tables. Small jobs mostly wait, so run them concurrently."""
    empty_tables = copy_tables(
        small_tables, tmp_path_factory.mktemp("empty"), lambda _, table: table[:0]
    )

    def run_query(query):
        return [
            query(spark, folder).toArrow() for folder in (small_tables, empty_tables)
        ]

    with ThreadPoolExecutor(len(ALL)) as pool:
        yield {query: pool.submit(run_query, query) for query in ALL}


@pytest.fixture(scope="module")
def given_documents(small_tables):
    return (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pandas()
    )


@pytest.mark.parametrize("query", ALL)
def test_empty_input_returns_same_schema_and_no_rows(results, query):
    populated, empty = results[query].result()
    assert len(populated) and not len(empty)
    assert (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(results, small_tables, query):
    expected = pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id"])
    assert_rows(results[query].result()[0].select(["doc_id"]), expected)


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.top_k_search])
def test_query_matches_reference_sql(results, small_tables, query):
    actual = results[query].result()[0]
    expected = (
        connect_duckdb(small_tables)
        .sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        .to_arrow_table()
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


def test_checksums_match_reference_token_ids(results, given_documents):
    def checksum(ids):
        return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

    doc_ids = given_documents["doc_id"]
    texts = given_documents["text"]
    token_ids = encode_texts(texts, end_id=2)
    expected_rows = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert_rows(results[queries.token_files].result()[0], expected_rows)

    expected_chunks = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc_id, ids in zip(doc_ids, encode_texts(texts, end_id=1))
        for start in range(0, len(ids), 4096)
    ]
    packed = results[queries.sequence_packing].result()[0]
    assert_rows(packed.drop_columns(["sequence_id", "offset"]), expected_chunks)
    sequence_lengths = packed.to_pandas().groupby("sequence_id")["length"].sum()
    assert (
        sequence_lengths.max() == 4096
        and len(sequence_lengths) <= sequence_lengths.sum() // 4096 + 2
    )


def test_source_mix_approximates_per_source_targets(results, given_documents):
    mix_df = results[queries.source_mix].result()[0].to_pandas().merge(given_documents)
    assert list(mix_df["size"]) == [len(words_of(text)) for text in mix_df["text"]]
    assert (mix_df["taken"] <= 3 * mix_df["size"]).all()
    source_stats = mix_df.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(mix_df["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_predicts_held_out_labels_without_leakage(
    spark, results, small_tables, tmp_path
):
    scores = results[queries.quality_scores].result()[0]
    held_out = (
        pq.read_table(f"{small_tables}/labels.parquet")
        .to_pandas()
        .merge(scores.to_pandas())
        .query("held_out")
    )
    assert pairwise_auc(held_out["quality"], held_out["score"]) > 0.9

    def flip_held_out_labels(name, table):
        if name != "labels":
            return table
        rows = zip(table["doc_id"].to_pylist(), table["quality"].to_pylist())
        flipped = [
            quality ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)
            for doc_id, quality in rows
        ]
        return pa.table({"doc_id": table["doc_id"], "quality": flipped})

    assert collect_sorted_rows(
        queries.quality_scores(
            spark, copy_tables(small_tables, tmp_path, flip_held_out_labels)
        )
    ) == collect_sorted_rows(scores)


def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, results, small_tables, monkeypatch
):
    for future in results.values():
        future.result()
    plans = []

    def capture_plans(materialize):
        return lambda df, *metrics: plans.append(physical_plan(df)) or materialize(
            df, *metrics
        )

    for module, name in (
        (steps, "materialize"),
        (steps, "materialize_measured"),
        (lookup, "materialize_measured"),
    ):
        monkeypatch.setattr(module, name, capture_plans(getattr(module, name)))
    with ThreadPoolExecutor(len(NATIVE_QUERIES)) as pool:
        final_plans = list(
            pool.map(
                lambda query: physical_plan(query(spark, small_tables)), NATIVE_QUERIES
            )
        )
    forbidden_nodes = (
        "Python",
        "Arrow",
        "Pandas",
        "CartesianProduct",
        "NestedLoopJoin",
    )
    assert len(plans) > 20 and not any(
        node in plan for plan in plans + final_plans for node in forbidden_nodes
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(500, 60)
    clean_rows = [
        (n, generate_text(n, 120), "en", [None, "a", "b"][n % 3]) for n in range(60)
    ]
    # Synthetic low-quality texts, a near duplicate, two texts sharing a passage, a duplicate row, and rows with no words or ID.
    low_quality_rows = [
        (100 + n, generate_text(100 + n, 80).upper().replace(" ", "!! "))
        for n in range(20)
    ]
    overlapping_rows = [
        (200, replace_words(clean_rows[0][1], [50], 0)),
        *((201 + n, f"{generate_text(201 + n, 90)} {passage}") for n in range(2)),
    ]
    edge_case_rows = [
        clean_rows[1],
        (None, generate_text(300, 9000), None, None),
        *enumerate(EDGE_CASE_TEXTS[:3], 400),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100)}
        for doc_id, *_ in clean_rows + low_quality_rows
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    docs = documents(
        spark, clean_rows + low_quality_rows + overlapping_rows + edge_case_rows
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)))
        outputs.append(to_pandas(docs).fillna({"doc_id": -1}))
    filtered_df, near_dedup_df, substring_dedup_df, mixed_df, packed_df = outputs

    assert sorted(filtered_df["doc_id"]) == [-1, 0, 1, *range(1, 60), 200, 201, 202]
    assert (
        sorted(near_dedup_df["doc_id"])
        == sorted(substring_dedup_df["doc_id"])
        == [-1, *range(60), 201, 202]
    )
    before, after = (
        df.set_index("doc_id")["text"].sort_index()
        for df in (near_dedup_df, substring_dedup_df)
    )
    assert after[after != before].map(words_of).to_dict() == {
        202: words_of(generate_text(202, 90))
    }
    assert (substring_dedup_df["n_chars"] == substring_dedup_df["text"].str.len()).all()
    assert (
        mixed_df["doc_id"].value_counts().max() == 3
        and (mixed_df["text"] == mixed_df["doc_id"].map(after)).all()
    )
    assert sorted(packed_df.query("piece == 0")["doc_id"]) == sorted(mixed_df["doc_id"])
