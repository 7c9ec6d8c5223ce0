"""Store a corpus as a single sequence of token ids with random access to any token.

A store is a directory with two Parquet tables. Each row of ``segments`` holds consecutive documents:
their ids, end offsets, and tokens as directly addressable codes. A segment's ``offset`` is relative
to the start of its ``part``, and ``parts`` records the start position of each part.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreflow.llm import dac
from scoreflow.llm.frames import broadcast_if_small, sanitized_text
from scoreflow.llm.texts import chunk_slices
from scoreflow.llm.tokenizing import TextEncoder, create_text_encoder
from scoreflow.operators.ordering import with_running_sums
from scoreflow.session import session_setting

_SEGMENT_SCHEMA = f"offset long, size long, doc_ids array<long>, ends array<long>, levels array<struct<{dac.LEVEL_SCHEMA}>>"
# Parquet readers buffer a whole row group; these options keep row groups small despite the large rows.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 4,
}
# Page size in tokens. Positions are matched to segments with an equi-join on the page number.
_PAGE_TOKENS = 1 << 18


@dataclass(frozen=True)
class _Segment:
    """A segment loaded in a task. ``start`` is the global position of its first token."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    levels: list[dac.Level]

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> _Segment:
        bounds = np.concatenate([[0], batch["ends"][row].values.to_numpy()])
        levels = [dac.Level(**level) for level in batch["levels"][row].as_py()]
        return cls(
            batch["start"][row].as_py(), batch["doc_ids"][row].values, bounds, levels
        )

    def documents(self) -> dict[str, object]:
        ids = pa.ListArray.from_arrays(
            self.bounds, dac.decode(self.levels).astype(np.int64)
        )
        return {
            "doc_id": self.doc_ids,
            "start": self.start + self.bounds[:-1],
            "ids": ids,
        }

    def checksums(self) -> dict[str, object]:
        documents = np.split(
            dac.decode(self.levels).astype("<u4", copy=False), self.bounds[1:-1]
        )
        return {
            "doc_id": self.doc_ids,
            "start": self.start + self.bounds[:-1],
            "n_tokens": np.diff(self.bounds),
            "ids_crc32": [zlib.crc32(ids) for ids in documents],
            "last_id": dac.decode_ids_at(self.levels, self.bounds[1:] - 1).astype(
                np.int64
            ),
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by :func:`write_token_store`."""

    spark: SparkSession
    path: str

    def _segments(self) -> DataFrame:
        parts = broadcast_if_small(self.spark.read.parquet(f"{self.path}/parts"))
        segments = self.spark.read.parquet(f"{self.path}/segments").join(parts, "part")
        return segments.withColumn("start", F.col("part_start") + F.col("offset"))

    def _per_document(
        self, extract_columns: Callable[[_Segment], dict], schema: str
    ) -> DataFrame:
        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield pa.RecordBatch.from_pydict(
                        extract_columns(_Segment.read(batch, row))
                    )

        return self._segments().mapInArrow(
            read_segments, f"doc_id long, start long, {schema}"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (the position of its first token) and token ``ids``."""
        return self._per_document(_Segment.documents, "ids array<long>")

    def checksums(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``last_id``.

        The CRC-32 covers the token ids as little-endian 32-bit integers. ``last_id`` is read through
        the rank directories, so comparing it with the end id validates those as well.
        """
        return self._per_document(
            _Segment.checksums, "n_tokens long, ids_crc32 long, last_id long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping null and out-of-range positions."""

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    segment = _Segment.read(batch, row)
                    token_positions = batch["wanted"][row].values.to_numpy()
                    ids = dac.decode_ids_at(
                        segment.levels, token_positions - segment.start
                    ).astype(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"position": token_positions, "token_id": ids}
                    )

        segments = self._segments()
        pages_expr = f"explode(sequence(start div {_PAGE_TOKENS}, (start + size - 1) div {_PAGE_TOKENS})) AS page"
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position div {_PAGE_TOKENS} AS page"
        ).distinct()
        matched = requested.join(
            segments.selectExpr("start", "size", pages_expr).hint("merge"), "page"
        )
        matched = matched.where("position >= start AND position < start + size")
        positions_by_segment = matched.groupBy("start").agg(
            F.collect_list("position").alias("wanted")
        )
        return segments.join(positions_by_segment, "start").mapInArrow(
            look_up_tokens, "position long, token_id long"
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    segment_bytes: int,
) -> Iterator[dict]:
    offset = 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"], segment_bytes):
            ids, bounds = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, bounds[1:], end_id)
            yield {
                "offset": offset,
                "size": len(ids),
                "doc_ids": batch["doc_id"][chunk].to_pylist(),
                "ends": bounds[1:] + np.arange(1, len(bounds)),
                "levels": [level._asdict() for level in dac.encode(ids)],
            }
            offset += len(ids)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    segment_bytes: int = 1 << 20,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    ``path`` is a new directory on any file system Spark can write to. ``tokenizer_file`` is read on
    the driver and broadcast to the executors. Each range partition becomes a file, and each segment
    covers up to ``segment_bytes`` of text; a longer text gets its own segment.

    A null or empty text yields only the end id. Every row is written, with duplicates adjacent.
    Null ids sort first, and different texts with the same id are ordered by hash.
    Other columns are ignored, and an empty input produces an empty store.
    """
    spark = docs.sparkSession
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = create_text_encoder(
                tokenizer_broadcast.value["definition"]
            )
        for segment in _build_segments(
            batches, tokenizer_broadcast.value["encoder"], end_id, segment_bytes
        ):
            yield pa.RecordBatch.from_pylist([segment], arrow_schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    segments = sorted_texts.mapInArrow(encode_partition, schema).withColumn(
        "part", F.spark_partition_id()
    )
    # Limit Arrow batches to a few segments, since workers also hold the encoder's cache in memory.
    with session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(8 * segment_bytes)
    ):
        segments.write.options(**_SEGMENT_OPTIONS).parquet(f"{path}/segments")
    tokenizer_broadcast.destroy()

    part_sizes = (
        spark.read.parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum("size").alias("size"))
    )
    parts, _ = with_running_sums(part_sizes, ["part"], {"part_end": "size"})
    parts.selectExpr("part", "part_end - size AS part_start").write.parquet(
        f"{path}/parts"
    )
    return TokenStore(spark, path)
