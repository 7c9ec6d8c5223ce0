"""Reports that each run one operator with production settings on a source's ``documents`` table."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.decontamination import compute_benchmark_overlap
from scoreflow.llm.language_model import fit_language_model, score_documents
from scoreflow.llm.mixing import plan_mix
from scoreflow.llm.personal_data import IDENTIFIER_KINDS, with_identifiers
from scoreflow.llm.quality import fit_quality_model, with_quality
from scoreflow.llm.sharding import assign_shards
from scoreflow.llm.simhash import cluster_near_duplicates
from scoreflow.llm.suffix_dedup import remove_duplicate_substrings
from scoreflow.llm.token_store import write_token_store
from scoreflow.llm.toxicity import fit_toxicity_model, with_toxicity
from scoreflow.partitioning import repartition_if_few_splits
from scoreflow.session import ensure_checkpoint_dir
from scoreflow.sources.tables import read_table

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, source, "documents"), "doc_id")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count and hash each document's plain PII spans, and list all spans, including obfuscated ones."""
    spans = F.col("identifiers")
    plain_spans = F.filter(spans, lambda span: ~span.disguised)
    return with_identifiers(_read_documents(spark, source)).select(
        "doc_id",
        *(
            _array_size(_filter_spans_by_kind(plain_spans, kind)).alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        (_array_size(spans) - _array_size(plain_spans)).alias("n_disguised"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's metrics and whether it passes the rules and a classifier fitted to ``labels``."""
    docs = _read_documents(spark, source)
    scored = with_quality(
        docs, fit_quality_model(docs, read_table(spark, source, "labels"))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def store_and_verify(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store and return checksums read back from its files.

    ``path`` defaults to a new directory under the shared checkpoint directory. The tokenizer is
    loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    path = (
        path or f"{ensure_checkpoint_dir(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    )
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    return write_token_store(docs, path, tokenizer_file, END_ID).checksums()


def token_store_checksums(
    spark: SparkSession, source: str, path: str | None = None
) -> DataFrame:
    """Store all documents as token ids, then read back each one's position, length and checksum."""
    return store_and_verify(read_table(spark, source, "documents"), path)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, source, "labels").where(~held_out)
    )
    return with_toxicity(
        docs.select("doc_id", "text"), model, keep_restored=False
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes, report the bytes removed and hash the remaining text."""
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(
        _read_documents(spark, source), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in 13-grams shared with ``benchmark``, and hash the matched item ids."""
    overlap = compute_benchmark_overlap(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a suffix tree language model trained on six of seven folds."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(7, 2)
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte, word and row count."""
    return assign_shards(_read_documents(spark, source), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "words",
    )


def simhash_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, source), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to a data mix sized at 150% of the corpus."""
    docs = _read_documents(spark, source)
    return (
        plan_mix(docs)
        .with_counts(docs)
        .select("doc_id", "size", "source_size", "target", "taken", "uses")
    )


REPORTS = (
    personal_data,
    quality_verdicts,
    token_store_checksums,
    toxicity_scores,
    repeated_passages,
    benchmark_contamination,
    language_model_scores,
    balanced_shards,
    simhash_classes,
    source_mix,
)
