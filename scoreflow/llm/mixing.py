"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreflow.llm.frames import (
    broadcast_if_small,
    document_key,
    temp_column_name,
    word_count,
)
from scoreflow.operators.ordering import with_running_sums
from scoreflow.session import reliable_checkpoint


@dataclass(frozen=True)
class MixSettings:
    """How to mix.

    Sources, ordered by code point with null last, take the ``weights`` in turn, over and over. The
    mix has ``budget`` times the words of all documents, and none of them over ``max_epochs`` times.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and max_epochs must be positive, and budget must not be negative"
            )

    def turns(self, key: Column) -> Column:
        """A document's places in its source's queue: one per epoch, each epoch shuffled anew."""
        return F.array(
            *(
                F.struct(
                    F.lit(epoch).alias("epoch"),
                    F.xxhash64(F.lit(self.seed), F.lit(epoch), key).alias("draw"),
                )
                for epoch in range(self.max_epochs)
            )
        )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Share the budget by weight, and reshare what sources can't supply until none is above its cap."""
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    level, capped_before = 0.0, None
    while True:
        is_capped = cap <= weight * level
        sums = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        capped, supplied, open_weight = sources.agg(*sums).first()
        if capped == capped_before or open_weight is None:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, (budget - (supplied or 0)) / open_weight)
        capped_before = capped


def _summarise_sources(
    items: DataFrame, recipe: MixSettings
) -> tuple[DataFrame, float]:
    """One row per source with its number, size and target; and the budget in words."""
    sizes = reliable_checkpoint(
        items.groupBy("source").agg(
            F.sum("words").alias("source_size"), F.lit(1).alias("one")
        )
    )
    sums = {"source_no": "one", "words_through": "source_size"}
    ranked, totals = with_running_sums(sizes, [F.col("source").asc_nulls_last()], sums)
    weights = F.lit([float(weight) for weight in recipe.weights])
    weighted = reliable_checkpoint(
        ranked.withColumn(
            "weight", weights[(F.col("source_no") - 1) % len(recipe.weights)]
        )
    )
    budget = recipe.budget * totals["words_through"]
    return _with_targets(weighted, budget, recipe.max_epochs), budget


@dataclass(frozen=True)
class Mix:
    """A planned mix.

    ``schedule`` has a row for each use of a document: ``doc_id``, ``source_no``, ``turn``,
    ``words``, ``finish_time`` and ``mixed_words``, the length of the mix up to and including it.
    ``sources`` has each source's size, target and ``last_turn`` that was served.
    """

    recipe: MixSettings
    schedule: DataFrame
    sources: DataFrame

    def _joined(self, docs: DataFrame, name: str) -> tuple[DataFrame, Column]:
        """``docs`` with their source's row as the struct ``name``, and how often each is used."""
        facts = F.col(name)
        sources = broadcast_if_small(self.sources.select(F.struct("*").alias(name)))
        joined = docs.join(sources, F.col("source").eqNullSafe(facts["source"]), "left")
        served = F.filter(
            self.recipe.turns(document_key()), lambda turn: turn <= facts["last_turn"]
        )
        return joined, F.size(served)

    def with_counts(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, the source's ``target``, ``uses`` and the words ``taken``."""
        name = temp_column_name("source")
        joined, uses = self._joined(docs, name)
        of_source = {
            column: F.col(name)[column] for column in ("source_size", "target")
        }
        counted = joined.withColumns({"size": word_count(), **of_source, "uses": uses})
        return counted.withColumn("taken", F.col("size") * F.col("uses")).drop(name)

    def apply(self, docs: DataFrame) -> DataFrame:
        """The mixed corpus: each row of ``docs``, unchanged, as often as the mix uses it."""
        name = temp_column_name("source")
        use = temp_column_name("use")
        joined, uses = self._joined(docs, name)
        return joined.withColumn(use, F.explode(F.array_repeat(F.lit(0), uses))).drop(
            name, use
        )


def plan_mix(docs: DataFrame, recipe: MixSettings = MixSettings()) -> Mix:
    """Interleave the sources of ``docs`` so that every prefix of the mix follows their targets.

    Each source queues its documents in shuffled order, epoch after epoch. A document's virtual
    finish time is the words that its source has queued up to and including it, divided by the
    source's target. All queues are range-sorted by that time, ties by source, and cut off at the
    budget. Running sums are taken over ranges, so a source may be of any size; texts are never
    shuffled, because a source's last served turn tells how often each of its documents is used.

    Null is a source of its own. A null or empty text has size 0, and a source without words has
    the target 0 and isn't served. Rows equal in id, text and source all count, and pass through the
    queue together. Other columns are ignored, an empty table gives an empty mix, and reruns agree.
    """
    sized = docs.select(
        "source", document_key().alias("key"), word_count().alias("words")
    )
    items = reliable_checkpoint(
        sized.groupBy("source", "key").agg(F.sum("words").alias("words"))
    )
    sources, budget = _summarise_sources(items, recipe)

    named = broadcast_if_small(
        sources.where("target > 0").withColumnRenamed("source", "name")
    )
    queued = items.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "key.doc_id",
        "source_no",
        "words",
        "target",
        ((F.col("words_through") - F.col("source_size")) * recipe.max_epochs).alias(
            "queue_start"
        ),
        F.explode(recipe.turns(F.col("key"))).alias("turn"),
    )
    queued, _ = with_running_sums(queued, ["source_no", "turn"], {"queue_end": "words"})
    finish_time = (F.col("queue_end") - F.col("queue_start")) / F.col("target")
    timed = queued.select(
        "doc_id", "source_no", "turn", "words", finish_time.alias("finish_time")
    )
    merged, _ = with_running_sums(
        timed, ["finish_time", "source_no", "turn"], {"mixed_words": "words"}
    )
    schedule = merged.where(F.col("mixed_words") <= budget)

    last_turns = schedule.groupBy("source_no").agg(F.max("turn").alias("last_turn"))
    served = sources.join(last_turns, "source_no", "left")
    return Mix(
        recipe,
        schedule,
        reliable_checkpoint(
            served.select("source", "source_no", "source_size", "target", "last_turn")
        ),
    )
