"""Score documents with a variable-order, word-level language model trained on the corpus itself.

The vocabulary and the probabilistic suffix tree grow with the corpus, so both remain DataFrames. Each
word that meets the minimum count has its own symbol in the tree. All other words share one rare symbol,
within which they keep their exact add-one unigram proportions, so every word gets its own probability.

Texts are processed in blocks. Each block's words and n-grams are shuffled to the buckets that count them
or hold the matching partition of a lookup table. Hashes are used only for partitioning; words and
n-grams are compared by value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoreflow.llm.frames import bucket_count, sanitized_text
from scoreflow.llm.parcels import (
    PAYLOAD_SCHEMA,
    columns_in,
    partition_into_payloads,
    pack,
    build_payload_table,
    unpack,
    words_to_columns,
    words_from_columns,
)
from scoreflow.llm.suffix_tree import (
    END_SYMBOL,
    LOG_FIXED_POINT_SCALE,
    MAX_DEPTH,
    PAD_SYMBOL,
    SYMBOL_COLUMNS,
    SuffixTree,
    count_suffixes,
    gram_lengths,
    extend_hashes,
    longest_grams,
    compute_partition_keys,
    sum_suffix_weights,
    suffixes,
)
from scoreflow.llm.texts import (
    SpanHasher,
    Words,
    ascii_lower,
    lengths_to_bounds,
    chunk_slices,
    to_flat_bytes,
    bounds_to_run_ids,
    run_starts,
    run_sums,
    mix_hash64,
)
from scoreflow.session import (
    reliable_checkpoint,
    checkpoint_and_release_shuffles,
    release_unused,
)

_RARE_SYMBOL = END_SYMBOL + 1
_FIRST_WORD_SYMBOL = END_SYMBOL + 2
# Word lookups build a hash table per chunk, so use larger chunks than usual to amortize the cost.
_CHUNK_BYTES = 4 << 20
_TOKENS_PER_BUCKET = 1_500_000
_TABLE_ROWS = 200_000
# Blocks are scored in this many passes, so only one pass's n-grams are on disk at a time.
_TURNS = 2
# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33
# Sentinel block id for payloads that come from a lookup table.
_NO_BLOCK = -1
# An n-gram is a hot-key candidate if it occurs _MIN_SAMPLED times in a one-eighth sample of a block's tokens.
_SAMPLE_STEP, _MIN_SAMPLED = 8, 3


@dataclass(frozen=True)
class TreeSettings:
    """Settings for training the suffix tree.

    Contexts have up to ``max_depth`` symbols, and a word gets its own symbol if it occurs at least
    ``min_count`` times. The same threshold, regardless of corpus size, determines whether a context
    stores a next symbol and whether the pair is a candidate for a longer context. See
    :meth:`SuffixTree.grown` for ``prior_weight`` and ``min_gain``.

    Up to ``broadcast_words`` of the most frequent words and ``broadcast_grams`` of the most frequent
    n-grams are handled map-side, and the rest are joined. These limits affect performance but not
    the result.
    """

    max_depth: int = MAX_DEPTH
    min_count: int = 5
    prior_weight: float = 100.0
    min_gain: float = 3.0
    broadcast_words: int = 200_000
    broadcast_grams: int = 20_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_depth <= MAX_DEPTH
            or self.min_count <= 0
            or self.prior_weight <= 0
        ):
            raise ValueError(
                f"max_depth must be 0 to {MAX_DEPTH}, and min_count and prior_weight positive"
            )
        if self.broadcast_words < 0 or self.broadcast_grams < 0:
            raise ValueError("broadcast_words and broadcast_grams must not be negative")


def _split_lowercase_words(texts: pa.Array) -> Words:
    data, bounds = to_flat_bytes(texts)
    return Words.split(ascii_lower(data), bounds)


@dataclass(frozen=True)
class _FrequentWords:
    """The most frequent words in descending order of frequency, with their counts and symbols."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``vocabulary`` holds every training ``word``, as bytes, with its ``count``.

    ``other_words`` holds the vocabulary entries not in ``frequent``, each with its ``symbol``.
    ``crowded`` holds the hashes of hot n-grams, which are too frequent to shuffle to a single bucket.
    """

    tree: SuffixTree
    vocabulary: DataFrame
    frequent: _FrequentWords
    other_words: DataFrame
    crowded: np.ndarray
    train_texts: int
    train_tokens: int
    distinct_tokens: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], 4 * _CHUNK_BYTES):
            texts = batch["text"][row_slice]
            counts = pa.chunked_array(
                [
                    _split_lowercase_words(texts[sub_slice]).to_arrow()
                    for sub_slice in chunk_slices(texts)
                ]
            )
            words, counts = counts.value_counts().flatten()
            yield pa.RecordBatch.from_pydict(
                {"word": words.cast(pa.binary()), "count": counts}
            )


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` top words by descending count, dropping any group of ties that doesn't fit."""
    histogram = (
        vocabulary.groupBy(F.col("count").alias("times"))
        .count()
        .orderBy(F.desc("times"))
        .limit(limit + 1)
    )
    frequencies, n_words = (column.to_numpy() for column in histogram.toArrow().columns)
    threshold = frequencies[np.cumsum(n_words) > limit].max(initial=0)
    top_words = vocabulary.where(F.col("count") > int(threshold)).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _assign_word_symbols(
    vocabulary: DataFrame, settings: TreeSettings
) -> tuple[_FrequentWords, DataFrame]:
    """Assign a symbol to each word, and return the frequent words and a DataFrame of the rest."""
    top_words = _select_most_frequent(
        vocabulary.select("word", "count"), settings.broadcast_words
    )
    counts = top_words["count"].to_numpy()
    symbols = np.where(
        counts >= settings.min_count,
        np.arange(len(counts)) + _FIRST_WORD_SYMBOL,
        _RARE_SYMBOL,
    )
    frequent = _FrequentWords(
        top_words["word"].combine_chunks().cast(pa.large_binary()), counts, symbols
    )
    other_words = (
        vocabulary.where(F.col("count") < int(counts[-1]))
        if len(counts)
        else vocabulary
    )
    # Numbering rows round-robin across partitions keeps the ids unique and small without a sort.
    partition_id = F.shiftright("row_no", _ROW_BITS)
    row_index = F.col("row_no") % (1 << _ROW_BITS)
    word_id = (
        _FIRST_WORD_SYMBOL
        + len(counts)
        + row_index * vocabulary.rdd.getNumPartitions()
        + partition_id
    )
    symbol = F.when(F.col("count") >= settings.min_count, word_id).otherwise(
        _RARE_SYMBOL
    )
    return frequent, other_words.select("word", "count", symbol.alias("symbol"))


def _build_blocks(
    docs: DataFrame, frequent: _FrequentWords, *passthrough_cols: str
) -> DataFrame:
    """Encode and checkpoint ``docs`` as numbered blocks, with an array for each of ``passthrough_cols``.

    ``parcel`` holds each text's word count and each word's dictionary index. The dictionary consists
    of the frequent words followed by the block's ``others``.
    """
    schema = StructType.fromDDL("tokens long, parcel binary, others binary")
    for name in passthrough_cols:
        schema.add(name, ArrayType(docs.schema[name].dataType))

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
                words, n_texts = (
                    _split_lowercase_words(batch["text"][row_slice]),
                    row_slice.stop - row_slice.start,
                )
                word_indices, distinct_words = words.encoded()
                dict_indices = (
                    pc.index_in(distinct_words, frequent.words)
                    .fill_null(-1)
                    .to_numpy()
                    .copy()
                )
                other_indices = np.flatnonzero(dict_indices < 0)
                dict_indices[other_indices] = len(frequent.words) + np.arange(
                    len(other_indices)
                )
                columns = {
                    "tokens": [len(word_indices) + n_texts],
                    "parcel": [pack(np.diff(words.bounds), dict_indices[word_indices])],
                    "others": [
                        pack(*words_to_columns(distinct_words.take(other_indices)))
                    ],
                }
                list_columns = {
                    name: pa.ListArray.from_arrays([0, n_texts], batch[name][row_slice])
                    for name in passthrough_cols
                }
                yield pa.RecordBatch.from_pydict(columns | list_columns)

    blocks = docs.select(*passthrough_cols, sanitized_text().alias("text")).mapInArrow(
        encode_blocks, schema
    )
    return reliable_checkpoint(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, bounds = to_flat_bytes(words)
    return SpanHasher(data)(bounds[:-1], bounds[1:])


def _to_gram_array(table: pa.Table) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in SYMBOL_COLUMNS])


def _map_tables(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str | StructType
) -> DataFrame:
    """Buffer the batches of a narrow ``df`` before applying ``func``, so that it emits large payloads."""

    def apply_buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(map(len, buffer)) >= _TABLE_ROWS
                or sum(buffered.nbytes for buffered in buffer) >= _CHUNK_BYTES
            ):
                yield from func(pa.Table.from_batches(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from func(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(apply_buffered, schema)


def _cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable,
    schema: object = PAYLOAD_SCHEMA,
) -> DataFrame:
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)


def _look_up_other_words(
    blocks: DataFrame, other_words: DataFrame, n_buckets: int
) -> DataFrame:
    """Return payloads with the index, symbol and count of each in-vocabulary word in the blocks' ``others``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed_words in zip(batch["block"].to_pylist(), batch["others"]):
                words = words_from_columns(*columns_in(packed_words))
                yield from partition_into_payloads(
                    block,
                    _hash_words(words),
                    n_buckets,
                    np.arange(len(words)),
                    words=words,
                ).to_batches()

    def partition_vocabulary(table: pa.Table) -> pa.Table:
        words = table["word"].combine_chunks()
        value_columns = (table[name].to_numpy() for name in ("symbol", "count"))
        return partition_into_payloads(
            _NO_BLOCK, _hash_words(words), n_buckets, *value_columns, words=words
        )

    def join_bucket(asked: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asked) or not len(offered):
            return build_payload_table([], [], [])
        symbols, counts, *vocab_columns = unpack(offered)
        word_indices, *request_columns = zip(*map(columns_in, asked["parcel"]))
        match_indices = (
            pc.index_in(
                words_from_columns(*map(np.concatenate, request_columns)),
                words_from_columns(*vocab_columns),
            )
            .fill_null(-1)
            .to_numpy()
        )
        payloads = [
            pack(
                indices[matches >= 0],
                symbols[matches[matches >= 0]],
                counts[matches[matches >= 0]],
            )
            for indices, matches in zip(
                word_indices,
                np.split(match_indices, np.cumsum(list(map(len, word_indices)))),
            )
        ]
        return build_payload_table(asked["block"], asked["bucket"], payloads)

    requests = blocks.select("block", "others").mapInArrow(
        build_requests, PAYLOAD_SCHEMA
    )
    return _cogroup_apply(
        requests,
        _map_tables(other_words, partition_vocabulary, PAYLOAD_SCHEMA),
        "bucket",
        join_bucket,
    )


def _map_symbols(
    blocks: DataFrame,
    frequent: _FrequentWords,
    word_lookups: DataFrame,
    func: Callable[[int, np.ndarray, np.ndarray, np.ndarray], pa.Table],
) -> DataFrame:
    """Map each block to payloads with ``func``, using ``word_lookups`` from :func:`_look_up_other_words`.

    ``func`` receives the block id, the symbols of its texts (each terminated by ``END_SYMBOL``), the
    training counts of its words, and the text boundaries as word offsets.
    """
    frequent_columns = frequent.symbols, frequent.counts

    def apply_to_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        lengths, dict_indices = unpack(block)
        n_other_words = max(
            int(dict_indices.max(initial=0)) + 1 - len(frequent_columns[0]), 0
        )
        symbols, counts = (
            np.append(column, np.full(n_other_words, default))
            for column, default in zip(frequent_columns, (_RARE_SYMBOL, 0))
        )
        if len(block_lookups):
            indices, *value_columns = unpack(block_lookups)
            indices = indices.astype(np.int64) + len(frequent_columns[0])
            symbols[indices], counts[indices] = value_columns
        bounds = lengths_to_bounds(lengths)
        return func(
            block["block"][0].as_py(),
            np.insert(symbols[dict_indices], bounds[1:], END_SYMBOL),
            counts[dict_indices],
            bounds,
        )

    return _cogroup_apply(
        blocks.select("block", "parcel"), word_lookups, "block", apply_to_block
    )


def _sample_hot_grams(
    blocks: DataFrame, frequent: _FrequentWords, settings: TreeSettings
) -> np.ndarray:
    """Return the hashes of the most frequent n-grams in a sample. This only affects where n-grams are processed."""
    symbol_lookup = np.append(frequent.symbols, _RARE_SYMBOL)

    def count_sampled_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lengths, dict_indices in map(columns_in, batch["parcel"]):
                symbols = np.insert(
                    symbol_lookup.take(dict_indices, mode="clip"),
                    lengths_to_bounds(lengths)[1:],
                    END_SYMBOL,
                )
                is_sampled = mix_hash64(np.arange(len(symbols))) % _SAMPLE_STEP == 0
                hashes = np.zeros(np.count_nonzero(is_sampled), np.uint64)
                for lagged_symbols in longest_grams(symbols, settings.max_depth)[
                    :, is_sampled
                ]:
                    hashes = extend_hashes(hashes, lagged_symbols)
                    unique_hashes, counts = np.unique(
                        hashes[lagged_symbols != PAD_SYMBOL].view(np.int64),
                        return_counts=True,
                    )
                    yield pa.RecordBatch.from_pydict(
                        {"hash": unique_hashes, "count": counts}
                    ).filter(counts >= _MIN_SAMPLED)

    sample_counts = (
        blocks.select("parcel")
        .mapInArrow(count_sampled_grams, "hash long, count long")
        .groupBy("hash")
        .sum("count")
    )
    top_grams = sample_counts.orderBy(F.desc("sum(count)"), "hash").limit(
        settings.broadcast_grams
    )
    return top_grams.toArrow()["hash"].to_numpy().view(np.uint64)


def _count_frequent_grams(
    docs: DataFrame,
    frequent: _FrequentWords,
    other_words: DataFrame,
    settings: TreeSettings,
    n_buckets: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return checkpointed counts of n-grams occurring at least ``min_count`` times, and the hot n-gram hashes."""
    blocks = _build_blocks(docs, frequent)
    hot_hashes = _sample_hot_grams(blocks, frequent, settings)
    word_lookups = checkpoint_and_release_shuffles(
        _look_up_other_words(blocks, other_words, n_buckets)
    )

    def partition_grams(block: int, symbols: np.ndarray, *_: np.ndarray) -> pa.Table:
        grams = longest_grams(symbols, settings.max_depth)
        ones = np.ones(len(symbols), np.uint8)
        hashes, hot_lengths = compute_partition_keys(grams, hot_hashes)
        hot_grams, hot_counts = count_suffixes(
            suffixes(grams, hot_lengths), ones, np.zeros_like(hot_lengths), 1
        )
        non_hot_indices = np.flatnonzero(hot_lengths < gram_lengths(grams))
        unaggregated = (
            column[non_hot_indices] for column in (hashes, ones, hot_lengths, *grams)
        )
        preaggregated = (
            compute_partition_keys(hot_grams, hot_hashes)[0],
            hot_counts,
            gram_lengths(hot_grams) - 1,
            *hot_grams,
        )
        hashes, *columns = map(np.concatenate, zip(unaggregated, preaggregated))
        return partition_into_payloads(block, hashes, n_buckets, *columns)

    def aggregate_counts(payloads: pa.Table) -> pa.Table:
        counts, skip_lengths, *grams = unpack(payloads)
        grams = np.stack(grams)
        grams, counts = count_suffixes(grams, counts, skip_lengths, settings.min_count)
        return pa.table(
            [
                column.astype(np.int64)
                for column in (*grams, gram_lengths(grams), counts)
            ],
            column_names,
        )

    column_names = [*SYMBOL_COLUMNS, "length", "count"]
    gram_payloads = _map_symbols(blocks, frequent, word_lookups, partition_grams)
    counts = gram_payloads.groupBy("bucket").applyInArrow(
        aggregate_counts, ", ".join(f"{name} long" for name in column_names)
    )
    return checkpoint_and_release_shuffles(counts), hot_hashes


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a model on all tokens in ``docs``: whitespace-separated, ASCII-lowercased words plus an end token.

    All counts are exact. Only the frequent words and hot n-grams, both bounded in number, are collected
    to the driver. A null text contributes only an end token, duplicate rows are counted each time, and
    empty input produces an empty model.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitized_text().alias("text"))
    vocabulary = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary = vocabulary.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = checkpoint_and_release_shuffles(
        vocabulary.withColumn("row_no", F.monotonically_increasing_id())
    )
    vocab_stats = vocabulary.agg(
        F.count("*"), F.count_if(F.col("count") < settings.min_count), F.sum("count")
    )
    n_texts, (vocab_size, rare_vocab_size, n_words) = docs.count(), vocab_stats.first()
    n_tokens = n_texts + (n_words or 0)
    n_distinct_tokens = vocab_size + (n_texts > 0)
    frequent, other_words = _assign_word_symbols(vocabulary, settings)

    n_buckets = bucket_count(docs, n_tokens, _TOKENS_PER_BUCKET)
    gram_counts, hot_hashes = _count_frequent_grams(
        docs, frequent, other_words, settings, n_buckets
    )
    release_unused(spark)

    # The rare symbol represents all words below min_count plus one out-of-vocabulary word.
    root_probability = (
        F.col("count")
        + F.when(F.col("s0") == _RARE_SYMBOL, rare_vocab_size + 1).otherwise(1)
    ) / (n_tokens + n_distinct_tokens + 1)
    tree = SuffixTree.grown(
        gram_counts,
        root_probability,
        settings.max_depth,
        settings.prior_weight,
        settings.min_gain,
    )
    return LanguageModel(
        tree,
        vocabulary.drop("row_no"),
        frequent,
        other_words,
        hot_hashes,
        n_texts,
        n_tokens,
        n_distinct_tokens,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    ``score`` is the text's log10 probability, with each token conditioned on the longest suffix of
    its history in the tree. ``base_score`` uses only the root: add-one smoothed unigrams with one
    extra entry for out-of-vocabulary words. ``n_known`` counts the tokens seen in training.

    A null or empty text is a single end token. Rows are scored independently, so duplicates and null
    ids need no special handling. Other columns are ignored, and empty input returns no rows.
    """
    hot_hashes = model.crowded
    depth = len(model.tree.levels)
    weights = model.tree.weights()
    blocks = _build_blocks(docs, model.frequent, "doc_id")
    n_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    n_buckets = bucket_count(
        docs, max(n_tokens, model.train_tokens) // _TURNS, _TOKENS_PER_BUCKET
    )

    def partition_weights(table: pa.Table) -> pa.Table:
        grams = _to_gram_array(table)
        values = table["weight"].to_numpy()
        hashes, hot_lengths = compute_partition_keys(grams, hot_hashes)
        non_hot_mask = hot_lengths < gram_lengths(grams)
        hot_payload = build_payload_table(
            [_NO_BLOCK], [-1], [pack(values[~non_hot_mask], *grams[:, ~non_hot_mask])]
        )[: int(not non_hot_mask.all())]
        return pa.concat_tables(
            [
                hot_payload,
                partition_into_payloads(
                    _NO_BLOCK,
                    hashes[non_hot_mask],
                    n_buckets,
                    values[non_hot_mask],
                    *grams[:, non_hot_mask],
                ),
            ]
        )

    weight_payloads = checkpoint_and_release_shuffles(
        _map_tables(weights, partition_weights, PAYLOAD_SCHEMA)
    )
    hot_weights = weight_payloads.where(F.col("bucket") < 0).toArrow()
    hot_weights = (
        np.stack(unpack(hot_weights))
        if len(hot_weights)
        else np.zeros((1 + len(SYMBOL_COLUMNS), 0), np.int64)
    )
    word_lookups = checkpoint_and_release_shuffles(
        _look_up_other_words(blocks, model.other_words, n_buckets)
    )

    def build_requests(
        block: int, symbols: np.ndarray, counts: np.ndarray, word_bounds: np.ndarray
    ) -> pa.Table:
        grams = longest_grams(symbols, depth)
        token_bounds = word_bounds + np.arange(len(word_bounds))
        hashes, hot_lengths = compute_partition_keys(grams, hot_hashes)
        non_hot_indices = np.flatnonzero(hot_lengths < gram_lengths(grams))
        local_terms = pack(
            np.diff(token_bounds),
            run_sums(counts > 0, word_bounds),
            run_sums(np.log10(counts + 1), word_bounds, np.float64).view(np.int64),
            run_sums(
                sum_suffix_weights(grams, hot_weights[1:], hot_weights[0]), token_bounds
            ),
        )
        requests = partition_into_payloads(
            block,
            hashes[non_hot_indices],
            n_buckets,
            *(
                column[non_hot_indices]
                for column in (bounds_to_run_ids(token_bounds), *grams)
            ),
        )
        # Terms computed map-side pass through a negative bucket id unique to this block.
        return pa.concat_tables(
            [build_payload_table([block], [-1 - block], [local_terms]), requests]
        )

    def run_scoring_pass(pass_index: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64("block"), F.lit(_TURNS)) == pass_index
        requests = _map_symbols(
            blocks.where(in_pass),
            model.frequent,
            word_lookups.where(in_pass),
            build_requests,
        )
        gains = _cogroup_apply(
            requests,
            weight_payloads.where(F.col("bucket") >= 0),
            "bucket",
            _compute_bucket_gains,
        )
        doc_ids = blocks.where(in_pass).select("block", "doc_id")
        return checkpoint_and_release_shuffles(
            _cogroup_apply(doc_ids, gains, "block", _sum_document_terms, schema)
        )

    schema = StructType.fromDDL(
        "n_tokens long, known_words long, log_counts double, context_gain double"
    )
    schema.add("doc_id", docs.schema["doc_id"].dataType)
    doc_terms = reduce(DataFrame.unionByName, map(run_scoring_pass, range(_TURNS)))

    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = (
        F.col("log_counts")
        + math.log10(model.train_texts + 1)
        - F.col("n_tokens") * log_total
    )
    return doc_terms.select(
        "doc_id",
        "n_tokens",
        (F.col("known_words") + int(model.train_texts > 0)).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("context_gain")).alias("score"),
    )


def _compute_bucket_gains(asked: pa.Table, offered: pa.Table) -> pa.Table:
    """Join one bucket's n-gram requests (``asked``) to its weights (``offered``) and sum the gains per text."""
    if len(asked) and asked["bucket"][0].as_py() < 0:
        return asked
    if not len(asked) or not len(offered):
        return build_payload_table([], [], [])
    weights, *model_grams = unpack(offered)
    text_ids_by_request, *grams = zip(*map(columns_in, asked["parcel"]))
    grams = np.stack([np.concatenate(parts) for parts in grams])
    gram_gains = sum_suffix_weights(grams, np.stack(model_grams), weights)
    payloads = []
    for text_ids, gains in zip(
        text_ids_by_request,
        np.split(gram_gains, np.cumsum(list(map(len, text_ids_by_request)))),
    ):
        text_ids = text_ids[gains != 0]
        gains = gains[gains != 0]
        starts = np.flatnonzero(run_starts(text_ids))
        payloads.append(
            pack(text_ids[starts], run_sums(gains, np.append(starts, len(text_ids))))
        )
    return build_payload_table(asked["block"], asked["bucket"], payloads)


def _sum_document_terms(block: pa.Table, parts: pa.Table) -> pa.Table:
    """Combine the map-side score terms with the per-bucket gains for each text in a block."""
    n_tokens, known_words, log_counts, gains = (
        column.astype(np.int64)
        for column in unpack(_filter_join_side(parts, joined=False))
    )
    if len(bucket_gains := _filter_join_side(parts, joined=True)):
        np.add.at(gains, *unpack(bucket_gains))
    return pa.table(
        {
            "n_tokens": n_tokens,
            "known_words": known_words,
            "log_counts": log_counts.view(np.float64),
            "context_gain": gains / LOG_FIXED_POINT_SCALE,
            "doc_id": block["doc_id"].combine_chunks().flatten(),
        }
    )


def _filter_join_side(parts: pa.Table, joined: bool) -> pa.Table:
    return parts.filter((parts["bucket"].to_numpy() >= 0) == joined)
