"""Normalize obfuscated identifiers while tracking each character's offset in the source text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Edit]]

# Cyrillic and Greek letters, dashes and full stops that look like ASCII characters.
_HOMOGLYPH_MAP = {
    **dict(zip("аеіјорсѕухԁһԛԝ", "aeijopcsyxdhqw")),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX")),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("。｡·", "."),
}
# Letters substituted for the digits they resemble.
_DIGIT_HOMOGLYPH_MAP = {"O": "0", "o": "0", "I": "1", "l": "1"}
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_NAME_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_SPOKEN_WORD_TO_CHAR = {
    **_NAME_TO_DIGIT,
    "oh": "0",
    "dot": ".",
    "point": ".",
    "dash": "-",
    "plus": "+",
}

_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7F\xC0-\xFF]")
_DIGIT_LIKE_WORD_PATTERN = re.compile(r"\b[0-9OoIl]{2,}+\b")
_NUMBER_WORD_PATTERN = re.compile(
    rf"\b(?:{'|'.join(_SPOKEN_WORD_TO_CHAR)}|[0-9]++)\b", re.IGNORECASE
)
_SPOKEN_NUMBER_PATTERN = re.compile(
    rf"{_NUMBER_WORD_PATTERN.pattern}(?:[ ,.()-]{{1,3}}{_NUMBER_WORD_PATTERN.pattern})++",
    re.IGNORECASE,
)
_DELIMITED_SYMBOL_PATTERN = re.compile(
    r" {0,3}[\[({<] ?(at|dot|@|\.) ?[\])}>] {0,3}|_(at|dot)_|-(at|dot)-", re.IGNORECASE
)
_SPACED_SYMBOL_PATTERN = re.compile(
    r" {1,3}(at|dot|\.) {1,3}| {0,3}(@) {0,3}", re.IGNORECASE
)
_SPACED_DOT_PATTERN = r" {1,3}(?:dot|\.) {1,3}"
_SPACED_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.%+-])(?P<name>[\w.%+-]++(?:{_SPACED_DOT_PATTERN}[\w%+-]++){{0,8}})"
    r"(?P<sign> {1,3}at {1,3}| {0,3}@ {0,3})"
    rf"(?P<host>[a-z0-9-]++(?:(?:\.|{_SPACED_DOT_PATTERN})[a-z0-9-]++)++)(?<=[a-z]{{2}})(?!@| at \S+(?:\.| dot )\w)"
    rf"|(?<![0-9])[0-9]++(?:(?:\.|{_SPACED_DOT_PATTERN})[0-9]++){{3}}",
    re.IGNORECASE | re.ASCII,
)

# RE2 prefilter: no transducer can produce an identifier from a text that doesn't match it.
OBFUSCATION_PREFILTER_PATTERN = (
    r"[0-9@]|[^\x00-\x7F\xC0-\xFF]|(?i:[\[({<_-] ?at ?[\])}>_-]|(?:\b|_)dot(?:\b|_)|\.[a-z\])}>-]| \. |\. [\])}>]"
    rf"|\b(?:{'|'.join(_SPOKEN_WORD_TO_CHAR)})[ ,.()-]+(?:{'|'.join(_SPOKEN_WORD_TO_CHAR)})\b)"
)


def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    folded = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize("NFKC", character)
    return folded if folded.isascii() else character


def homoglyphs(text: str) -> Iterator[Edit]:
    """Fold homoglyphs, full-width and styled characters to ASCII, and remove invisible characters."""
    for match in _NON_ASCII_PATTERN.finditer(text):
        if (folded := _fold_to_ascii(match[0])) != match[0]:
            yield *match.span(), folded


def letters_as_digits(text: str) -> Iterator[Edit]:
    """Replace O/o with 0 and I/l with 1 in words that otherwise consist of digits."""
    for match in _DIGIT_LIKE_WORD_PATTERN.finditer(text):
        if not match[0].isalpha():
            for offset, character in enumerate(match[0], match.start()):
                if character in _DIGIT_HOMOGLYPH_MAP:
                    yield offset, offset + 1, _DIGIT_HOMOGLYPH_MAP[character]


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out numbers to digits. A single number word is treated as prose and left unchanged."""
    for number in _SPOKEN_NUMBER_PATTERN.finditer(text):
        words = list(_NUMBER_WORD_PATTERN.finditer(text, *number.span()))
        replacements = [_SPOKEN_WORD_TO_CHAR.get(word[0].lower()) for word in words]
        if (
            sum(replacement is not None for replacement in replacements) < 2
            and replacements[0] != "+"
        ):
            continue
        for word, replacement, next_word in zip(
            words, replacements, [*words[1:], None]
        ):
            if replacement is not None:
                yield *word.span(), replacement
            if next_word and not text[word.end() : next_word.start()].strip(" ,-"):
                yield word.end(), next_word.start(), ""


def _to_symbol_edit(match: re.Match) -> Edit:
    return *match.span(), "@" if match[match.lastindex].lower() in ("at", "@") else "."


def marked_signs(text: str) -> Iterator[Edit]:
    """Replace delimited forms such as ``[at]``, ``(dot)``, ``[.]`` and ``_at_`` with ``@`` or ``.``."""
    return map(_to_symbol_edit, _DELIMITED_SYMBOL_PATTERN.finditer(text))


def _is_prose(address: re.Match) -> bool:
    """Return whether a bare "at" is the only evidence of an address, as in "find us at example.org"."""
    is_plain_word = (address["name"] or "").rstrip(".%").replace("-", "").isalpha()
    return (
        is_plain_word
        and address["sign"].strip() in ("at", "At")
        and " " not in address["host"]
    )


def loose_signs(text: str) -> Iterator[Edit]:
    """Collapse a bare "at" or "dot", or a space-padded symbol, to ``@`` or ``.`` in email and IP addresses."""
    for address in _SPACED_EMAIL_PATTERN.finditer(text):
        if not _is_prose(address):
            yield from map(
                _to_symbol_edit, _SPACED_SYMBOL_PATTERN.finditer(text, *address.span())
            )


TRANSDUCERS: tuple[Transducer, ...] = (
    homoglyphs,
    letters_as_digits,
    marked_signs,
    spelled_digits,
    loose_signs,
)


@dataclass(frozen=True)
class TransducerOutput:
    """The output of one transducer, with each edit's span in the output and in the input."""

    text: str
    written: list[tuple[int, int]]
    replaced: list[tuple[int, int]]

    @classmethod
    def apply(cls, transducer: Transducer, source: str) -> TransducerOutput:
        pieces = []
        output_spans = []
        source_spans = []
        source_offset = 0
        output_length = 0
        for start, end, replacement in transducer(source):
            pieces += source[source_offset:start], replacement
            output_length += start - source_offset + len(replacement)
            output_spans.append((output_length - len(replacement), output_length))
            source_spans.append((start, end))
            source_offset = end
        return cls(
            "".join([*pieces, source[source_offset:]]), output_spans, source_spans
        )

    def _origin(self, offset: int) -> tuple[int, int]:
        edit_index = bisect_right(self.written, offset, key=lambda span: span[0]) - 1
        if edit_index >= 0:
            if offset < self.written[edit_index][1]:
                return self.replaced[edit_index]
            offset += self.replaced[edit_index][1] - self.written[edit_index][1]
        return offset, offset + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to the input span that produced it."""
        return self._origin(start)[0], self._origin(end - 1)[1]
