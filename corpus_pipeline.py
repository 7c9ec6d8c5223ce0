"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the source containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves the document schema. See each stage's
operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scoreflow.llm.decontamination import drop_contaminated
from scoreflow.llm.mixing import plan_mix
from scoreflow.llm.quality import drop_low_quality, fit_quality_model
from scoreflow.llm.queries import store_and_verify
from scoreflow.llm.simhash import drop_near_duplicates
from scoreflow.session import ensure_checkpoint_dir
from scoreflow.sources import files
from scoreflow.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents rejected by heuristic rules or a classifier trained on ``labels``."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per cluster: the one with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with ``benchmark``; documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each one zero, one or two times."""
    return plan_mix(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to a new token store on shared storage, read it back and return its checksums."""
    return store_and_verify(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run ``STAGES`` on the source's ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under its name in ``folder`` and read back, so losing an
    executor never recomputes an earlier stage. ``folder`` defaults to a new directory on shared storage.

    With ``resume``, a failed run in ``folder`` continues after its last completed stage; completed stages
    don't pick up later source changes. Without it, a folder containing an earlier run is rejected.
    """
    folder = folder or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    stage_completed = [files.exists(spark, f"{folder}/{name}") for name, _ in STAGES]
    if any(stage_completed) and not resume:
        raise FileExistsError(
            f"{folder} holds an earlier run; resume it or name a new folder"
        )
    if stage_completed != sorted(stage_completed, reverse=True):
        raise FileExistsError(
            f"{folder} holds the result of a stage without that of the stage before"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        files.add_folder_once(
            spark,
            f"{folder}/{name}",
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
