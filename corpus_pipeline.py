"""Turn stored documents into packed training sequences using the `txwatch.llm` operators.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. All stages but the last preserve their input columns,
regardless of name; the last reads only `doc_id` and `text`. Every stage processes text without
truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from txwatch.llm.mixing import mix_sources, word_count
from txwatch.llm.packing import pack_documents
from txwatch.llm.quality import drop_low_quality
from txwatch.llm.queries import MIX_CONFIG, document_site
from txwatch.llm.secret_scan import find_secrets
from txwatch.llm.simhash import drop_near_duplicates
from txwatch.llm.tables import read_table
from txwatch.session import build_session
from txwatch.workspace import drop_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    Each row is scored on its own text and site, even if its id is null or duplicated.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"), *document_site())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster, duplicate rows collapse to one, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder tag and recompute `n_chars`.

    Rows without secrets pass through unchanged, including duplicates and those with null or empty text.
    """
    scanned_df = find_secrets(docs.select("text", struct("*").alias("row")))
    redacted_row = (
        col("row")
        .withField("text", col("redacted"))
        .withField("n_chars", length("redacted").cast("long"))
    )
    return scanned_df.select(
        when(size("spans") > 0, redacted_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the configured source mix, emitting each document zero, one or two times.

    Null and empty texts are dropped, null is treated as a separate source, and duplicate rows count as distinct documents.
    """
    nested_df = docs.select("doc_id", "source", struct("*").alias("document"))
    return (
        mix_sources(nested_df, **MIX_CONFIG, size=word_count("document.text"))
        .whole_copies()
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ids as pieces of packed 2048-token sequences.

    Null or empty text yields only the end token, and `entry` distinguishes duplicate rows of a document.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(previous_df)
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables `documents` and `labels`"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    given = parser.parse_args()
    run(build_session(), given.data_dir).write.parquet(given.output_dir)
