"""Predefined queries for the corpus operators. Each takes a SparkSession and a directory of Parquet tables.

Queries that can be expressed in SQL have an equivalent `*_SQL` constant in the DuckDB dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, regexp_replace, sha2, trim

from tabgrove.llm.expressions import text_or_empty
from tabgrove.llm.licenses import scan_licenses
from tabgrove.llm.mixing import plan_mix
from tabgrove.llm.near_duplicates import near_duplicate_classes
from tabgrove.llm.packing import chunk_documents, pack
from tabgrove.llm.quality_classifier import QualityClassifier
from tabgrove.llm.quality_rules import evaluate_quality
from tabgrove.llm.search import build_index, quantize, top_k
from tabgrove.llm.substrings import find_repeats
from tabgrove.llm.token_files import read_token_files, write_token_files
from tabgrove.llm.tokenizing import DocumentEncoder, tokenizer_file
from tabgrove.llm.urls import ALLOW, BLOCK, UrlRule, is_junk_page, classify_urls
from tabgrove.operators.ordered import with_rank
from tabgrove.sources.scratch import create_scratch_folder
from tabgrove.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"

# Site rules as (action, host, path prefix).
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    return scan_licenses(read_table(spark, tables_dir, "documents")).drop("matches")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and return word counts and a hash of the remaining words."""
    deduped = find_repeats(read_table(spark, tables_dir, "documents"))
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page URL using the site rules, falling back to the junk rate of its path template."""
    return classify_urls(
        read_table(spark, tables_dir, "pages"), URL_RULES, is_junk_page(col("html"))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's word allocation for a corpus-sized mix weighted by `cycling_weights`."""
    docs = read_table(spark, tables_dir, "documents")
    return plan_mix(docs, cycling_weights(docs))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return each document's offset and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    encoder = DocumentEncoder(spark, tokenizer_file(TOKENIZER), end_id=2)
    write_token_files(read_table(spark, tables_dir, "documents"), path, encoder)
    return _with_checksum(read_token_files(spark, path))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a third of the labels held out from training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = fit_quality_classifier(
        docs, read_table(spark, tables_dir, "labels")
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-document counts and check them against fixed thresholds and language and source baselines."""
    return evaluate_quality(read_table(spark, tables_dir, "documents"))


def top_k_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by inner product, with components quantized to 1/256."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position."""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its first member."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on `labels.quality`, excluding the held-out documents."""
    return QualityClassifier.fit(
        docs,
        labels.filter(~_is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, 2, ... to sources sorted by code point, nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    return ranked.select("source", ((col("place") - 1) % 3 + 1).alias("weight"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file(TOKENIZER), end_id=1)
    return pack(_with_checksum(chunk_documents(docs, encoder)))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")
