"""Brute-force Python reference implementations of the document reports."""

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash

from tests.llm.made_up import ascii_lower, split_on_whitespace

_IDENTIFIERS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def _is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_plain_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in _IDENTIFIERS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def remove_duplicate_spans(
    texts: list[bytes], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(text[start : start + window_size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


def tokens(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(ascii_lower(text)), None]


def unigram_scores(docs: list[dict]) -> list[dict]:
    counts = Counter(
        token
        for doc in docs
        if not in_fold(doc["doc_id"], 7, 2)
        for token in tokens(doc["text"])
    )
    total = counts.total()
    return [
        {
            "doc_id": doc["doc_id"],
            "held_out": in_fold(doc["doc_id"], 7, 2),
            "n_tokens": len(doc_tokens := tokens(doc["text"])),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": total,
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        }
        for doc in docs
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bits = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "".join("01"[2 * column.count("1") > len(shingles)] for column in bits) or "0",
        2,
    )


def hamming_classes(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each unsigned fingerprint to its connected component, using pairwise Hamming distances."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members += neighbours
        components.update(dict.fromkeys(members, frozenset(members)))
    return components


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while weights:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2.0 * sizes[name]
            for name in weights
            if allocations[name] > 2 * sizes[name]
        }
        targets.update(capped or allocations)
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets
