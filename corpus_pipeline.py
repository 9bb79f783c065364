"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage except the last
preserves the input columns. Empty input produces empty output. See each operator for null handling and tie-breaking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tabgrove.llm.mixing import mix
from tabgrove.llm.near_duplicates import drop_near_duplicates
from tabgrove.llm.queries import cycling_weights, fit_quality_classifier, packed_pieces
from tabgrove.llm.substrings import remove_repeats
from tabgrove.sources.scratch import materialize_as_parquet
from tabgrove.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Documents with no words are always dropped."""
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with a null id are deduplicated by text."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages also found under a lower id, drop documents left with no words, and recompute `n_chars`."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to weight the sources (including null) 1, 2, 3, 1, ... by word count."""
    return mix(docs, cycling_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences. Duplicate rows are packed once per occurrence."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_first_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
