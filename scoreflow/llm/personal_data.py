"""Detect and mask PII: email and IP addresses, card and phone numbers, including obfuscated forms."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scoreflow.llm.frames import with_text_columns
from scoreflow.llm.transducers import (
    OBFUSCATION_PREFILTER_PATTERN,
    TRANSDUCERS,
    TransducerOutput,
)

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_SCHEMA = "identifiers array<struct<kind string, start long, end long, value string, disguised boolean>>"
_CHUNK_BYTES = 8 << 20

# Possessive quantifiers and lookbehinds keep the search linear on long runs of letters or digits.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0 if "@" in text else len(text)
    while match := _EMAIL_PATTERN.match(
        text, position
    ) or _EMAIL_AT_BOUNDARY_PATTERN.search(text, position):
        yield match
        position = match.end()


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 10 <= sum(character.isdigit() for character in candidate) <= 15


def _find_plain_identifiers(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation."""
    yield from (("email", match) for match in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, match) for match in pattern.finditer(text) if is_valid(match[0])
        )


def _find_normalised_identifiers(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield identifiers found after applying the transducers, with spans mapped back to ``text``."""
    normalised, steps = text, []
    for transducer in TRANSDUCERS:
        steps.append(TransducerOutput.apply(transducer, normalised))
        normalised = steps[-1].text
    if normalised == text:
        return
    for kind, match in _find_plain_identifiers(normalised):
        span = match.span()
        for step in reversed(steps):
            span = step.source_span(*span)
        yield kind, *span, match[0]


def find_identifiers(text: str) -> list[tuple[str, int, int, str, bool]]:
    """Return the identifiers in a single text; see :func:`with_identifiers`."""
    identifiers = {
        (kind, *match.span()): (match[0], False)
        for kind, match in _find_plain_identifiers(text)
    }
    for kind, start, end, value in _find_normalised_identifiers(text):
        identifiers.setdefault((kind, start, end), (value, True))
    sorted_spans = sorted(
        identifiers,
        key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0]), span[2]),
    )
    return [(*span, *identifiers[span]) for span in sorted_spans]


def _find_identifiers_batch(texts: pa.Array) -> dict[str, list]:
    identifiers: list[list] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, OBFUSCATION_PREFILTER_PATTERN)
    ):
        identifiers[row] = find_identifiers(texts[row].as_py())
    return {"identifiers": identifiers}


def with_identifiers(docs: DataFrame) -> DataFrame:
    """Add an ``identifiers`` column of PII spans, sorted by start and then in ``IDENTIFIER_KINDS`` order.

    Each text is searched as is, and again after a cascade of transducers has normalised
    homoglyphs, spelled-out digits and at/dot obfuscation. Each transducer records its edits, so
    ``start`` and ``end`` (exclusive) are always code point offsets into the original text. ``value``
    is the unobfuscated form, and ``disguised`` flags spans found only in the second pass, which may
    overlap plain ones.

    Rows are processed independently without a shuffle, and only ``text`` is read: duplicate rows get
    identical lists, and null or empty text gives an empty list. Runtime is linear in text length. An
    existing ``identifiers`` column is replaced, and empty input returns an empty DataFrame.
    """
    return with_text_columns(docs, _find_identifiers_batch, _SCHEMA, _CHUNK_BYTES)


def _mask_identifiers_batch(texts: pa.Array, mask: str) -> dict[str, list[str]]:
    masked = texts.to_pylist()
    for row, spans in enumerate(_find_identifiers_batch(texts)["identifiers"]):
        if spans:
            characters = list(masked[row])
            for _, start, end, *_ in spans:
                characters[start:end] = mask * (end - start)
            masked[row] = "".join(characters)
    return {"text": masked}


def mask_identifiers(docs: DataFrame, mask: str = "*") -> DataFrame:
    """Replace every character of ``text`` that :func:`with_identifiers` would report with ``mask``.

    All offsets into the text stay valid. Null text becomes an empty string.
    """
    if len(mask) != 1:
        raise ValueError("mask must be one character")
    return with_text_columns(
        docs,
        lambda texts: _mask_identifiers_batch(texts, mask),
        "text string",
        _CHUNK_BYTES,
    )
