"""Corpus jobs, each applying one operator to a full table with production settings.

Jobs report digests instead of texts and token ids so that runs are cheap to compare. Call the
operators directly to get the full outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import (
    decontamination,
    embedding_dedup,
    packing,
    pii,
    simhash,
    substring_dedup,
    suffix_dedup,
    tokenization,
    toxicity,
    url_filter,
)
from wattlake.sources.inputs import read_input_with_inferred_schema

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

URL_RULES = (
    (url_filter.ALLOW, "com", "/"),
    (url_filter.BLOCK, "example.com", "/en/"),
    (url_filter.ALLOW, "www.example.com", "/en/"),
    (url_filter.BLOCK, "net", "/es/"),
    (url_filter.BLOCK, "net", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document matches a benchmark item, exactly or approximately."""
    benchmark = read_input_with_inferred_schema(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_overlaps(
        _read_documents(spark, data_dir), benchmark
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_plan(_read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenization.tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    chunks_with_checksum = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(chunks_with_checksum, SEQUENCE_TOKENS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii.find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep per group."""
    embeddings = read_input_with_inferred_schema(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicate_vectors(embeddings)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawled page is allowed, and which URL rule applied."""
    pages = read_input_with_inferred_schema(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed from each document as part of duplicated passages."""
    deduplicated = substring_dedup.remove_repeated_windows(
        _read_documents(spark, data_dir)
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of bytes removed from each document as duplicates of earlier substrings."""
    return suffix_dedup.remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the holdout labels."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_classifier(
        docs, read_input_with_inferred_schema(spark, data_dir, "labels")
    )
    scores = toxicity.score_documents(docs, model)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_classifier(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, excluding the 25% holdout set reserved for evaluation."""
    return toxicity.train_classifier(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_with_inferred_schema(spark, data_dir, "documents")
