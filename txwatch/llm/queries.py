"""Compact reports from running each operator on its full input table with production settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from txwatch.llm.chat import expand_by_length, parse_turns, trainable_text
from txwatch.llm.embedding_dedup import cluster_embeddings
from txwatch.llm.language import fit_language_model, identify_language
from txwatch.llm.mixing import mix_sources, word_count
from txwatch.llm.neighbours import find_nearest_neighbours
from txwatch.llm.packing import pack_documents
from txwatch.llm.pii import PiiDetector, detect_pii
from txwatch.llm.pii_candidates import STRICT
from txwatch.llm.pii_examples import generate_synthetic_examples
from txwatch.llm.quality import score_quality
from txwatch.llm.secret_scan import BASE_RULES, find_secrets
from txwatch.llm.simhash import cluster_by_simhash
from txwatch.llm.tables import read_table
from txwatch.workspace import materialize

# Source weights cycle through 5, 2, 1. The total budget is 1.5x the corpus size, with at most two epochs per source.
MIX_CONFIG = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2}


def document_site() -> tuple[Column, Column]:
    """Return `source` and `lang` as proxies for host and path, since the stored documents have no URL."""
    return col("source"), col("lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and report each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest of the spans with probability 1."""
    documents = read_table(spark, data_dir, "documents")
    findings = detect_pii(
        documents, PiiDetector.fit(generate_synthetic_examples(documents))
    )
    return _build_span_report(
        findings,
        [generator.kind for generator in STRICT],
        lambda span: span["probability"] == 1,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's size and target, and the words it contributes to the mix."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix = mix_sources(materialize(sizes, "sizes"), **MIX_CONFIG, size=col("size"))
    return mix.documents().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, kinds, lambda span: span["kind"].isin(kinds))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% marked `held_out`."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's links and connected component within its label, at a cosine threshold of 0.98."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether to keep it."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels, *document_site())


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash of four-word shingles and its component at a maximum Hamming distance of 4."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then hash the turns and trainable replies parsed back from them."""
    regular_report, long_report = map(
        _summarize_examples, expand_by_length(turns, keep_unanswered=True)
    )
    return regular_report.unionByName(long_report)


def _summarize_examples(examples: DataFrame) -> DataFrame:
    parsed = col("parsed")
    turn_texts = transform(
        parsed, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_examples = examples.withColumn(
        "parsed", when(col("is_whole"), parse_turns(col("text")))
    ).select(
        "conv_id",
        array_size(parsed).cast("long").alias("n_parsed"),
        sha2(array_join(turn_texts, ""), 256).alias("digest"),
        struct("n_turns", trainable_text().alias("text")).alias("reply"),
        length("text").alias("n_chars"),
    )
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed_examples.groupBy("conv_id").agg(
        F.max("n_parsed").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _build_span_report(
    findings: DataFrame, base_kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
