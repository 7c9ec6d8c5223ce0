"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import sanitized_text
from scoreflow.session import reliable_checkpoint


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated texts with a binary ``label`` and a pseudorandom sort key, ``rank``.

    The sample has at most ``max_rows`` texts and ``max_bytes`` bytes, and is independent of input
    order and partitioning. Null ids and labels other than 0 and 1 are ignored. Conflicting labels
    for the same id or text resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = (
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy(sanitized_text().alias("text")).agg(
        F.max("label").alias("label")
    )
    texts = reliable_checkpoint(
        texts.where(F.octet_length("text") <= max_bytes).withColumn(
            "rank", F.xxhash64("text")
        )
    )

    cutoff_rank, total_bytes = None, 0
    for rank, text_bytes in (
        texts.select("rank", F.octet_length("text"))
        .orderBy("rank")
        .limit(max_rows)
        .collect()
    ):
        total_bytes += text_bytes
        if total_bytes <= max_bytes:
            cutoff_rank = rank
    return texts.where(F.col("rank") <= F.lit(cutoff_rank))
