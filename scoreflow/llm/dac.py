"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for sequences of unsigned ids.

Each id is split into bit chunks, least significant first. Level 0 stores every id's first chunk, level 1
the second chunk of ids that have one, and so on. Each level's continuation bitmap flags ids with more
chunks, and the number of set bits before an id's flag is its position in the next level. A rank directory
returns that count in constant time, allowing random access without decoding neighbouring ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

LEVEL_SCHEMA = "width int, size long, chunks binary, more binary, ranks binary"

_MAX_WIDTH = 16
# Number of 64-bit bitmap words covered by each 32-bit count in the rank directory.
_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 32 / (64 * _WORDS_PER_RANK)


def _byte_shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (chunk index, byte index, bit shift) for each overlap when packing eight chunks into ``width`` bytes."""
    for chunk in range(8):
        for byte in range(chunk * width // 8, (chunk * width + width + 7) // 8):
            yield chunk, byte, chunk * width - 8 * byte


def _shift_bits(values: np.ndarray, shift: int) -> np.ndarray:
    return values << shift if shift >= 0 else values >> -shift


class Level(NamedTuple):
    """A level of ``size`` little-endian ``width``-bit chunks; the last level has no bitmap or rank directory."""

    width: int
    size: int
    chunks: bytes
    more: bytes
    ranks: bytes

    @classmethod
    def build(cls, width: int, chunks: np.ndarray, has_more: np.ndarray) -> Level:
        unpacked = (
            np.pad(chunks.astype(np.uint16), (0, -len(chunks) % 8))
            .reshape(-1, 8)
            .T.copy()
        )
        packed = np.zeros((width, unpacked.shape[1]), np.uint16)
        for chunk, byte, shift in _byte_shifts(width):
            packed[byte] |= _shift_bits(unpacked[chunk], shift)
        bitmap = np.packbits(
            np.pad(has_more, (0, -len(has_more) % (64 * _WORDS_PER_RANK))),
            bitorder="little",
        )
        popcounts = (
            np.bitwise_count(bitmap.view("<u8"))
            .reshape(-1, _WORDS_PER_RANK)
            .sum(axis=1)
        )
        ranks = (popcounts.cumsum() - popcounts).astype("<u4")
        return cls(
            width,
            len(chunks),
            packed.astype(np.uint8).T.tobytes(),
            bitmap.tobytes(),
            ranks.tobytes(),
        )

    def all_chunks(self) -> np.ndarray:
        packed = (
            np.frombuffer(self.chunks, np.uint8)
            .reshape(-1, self.width)
            .T.astype(np.uint16, order="C")
        )
        unpacked = np.zeros((8, packed.shape[1]), np.uint16)
        for chunk, byte, shift in _byte_shifts(self.width):
            unpacked[chunk] |= _shift_bits(packed[byte], -shift)
        return (
            (unpacked & (1 << self.width) - 1)
            .T.astype(np.uint32, order="C")
            .ravel()[: self.size]
        )

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        data = np.frombuffer(self.chunks, np.uint8)
        bit_offsets = positions * self.width
        words = sum(
            data.take((bit_offsets >> 3) + byte, mode="clip").astype(np.int64)
            << 8 * byte
            for byte in range(3)
        )
        return (words >> (bit_offsets & 7) & (1 << self.width) - 1).astype(np.uint32)

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        if not self.more:
            return np.zeros(len(positions), bool)
        return (
            np.frombuffer(self.more, np.uint8)[positions >> 3] >> (positions & 7) & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in the continuation bitmap."""
        blocks, bit_offsets = np.divmod(positions, 64 * _WORDS_PER_RANK)
        words = np.frombuffer(self.more, "<u8").reshape(-1, _WORDS_PER_RANK)[blocks]
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_bits)
        return np.frombuffer(self.ranks, "<u4")[blocks] + popcounts.sum(
            axis=1, dtype=np.int64
        )


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size of ``ids``, including bitmaps and rank directories."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        level_size = np.count_nonzero(ids >= 1 << low) if low else len(ids)
        best[low] = min(
            (
                level_size * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, min(low + _MAX_WIDTH, max_bits) + 1)
        )
    return best[0][1]


def encode(ids: np.ndarray) -> list[Level]:
    """Encode ids as DAC levels. Supports fewer than 2**32 ids of up to 32 bits each."""
    remaining = ids.astype(np.uint32, copy=False)
    levels = []
    for width in find_optimal_widths(remaining):
        chunks = remaining & (1 << width) - 1
        remaining = remaining >> width
        has_more = remaining != 0
        levels.append(
            Level.build(width, chunks, has_more if has_more.any() else has_more[:0])
        )
        remaining = remaining.take(np.flatnonzero(has_more))
    return levels


def decode(levels: Sequence[Level]) -> np.ndarray:
    """Decode all ids in a single pass over each level."""
    ids = levels[-1].all_chunks()
    for level in reversed(levels[:-1]):
        has_more = np.unpackbits(
            np.frombuffer(level.more, np.uint8), bitorder="little"
        ).view(bool)
        high_bits = ids << level.width
        ids = level.all_chunks()
        ids[np.flatnonzero(has_more)] |= high_bits
    return ids


def decode_ids_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the ids at ``positions``; each costs one chunk read and one rank query per level it spans."""
    positions = np.asarray(positions, np.int64)
    if ((positions < 0) | (positions >= levels[0].size)).any():
        raise IndexError(f"a place is not among the {levels[0].size} ids")
    ids = np.zeros(len(positions), np.uint32)
    pending_idx = np.arange(len(positions))
    shift = 0
    for level in levels:
        ids[pending_idx] |= level.chunks_at(positions) << shift
        has_more = level.goes_on(positions)
        pending_idx = pending_idx[has_more]
        positions = level.rank(positions[has_more])
        shift = shift + level.width
    return ids
