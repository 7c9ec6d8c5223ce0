"""Strict numeric parsing and math helpers for binary classification.

Most parsers take a column or field name. They are applied to a dozen columns at a time, and
a single SQL expression is much cheaper to build than a chain of ``Column`` calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast also accepts NaN, Infinity, 7.4d, hexadecimal and surrounding tabs. Restricted to these
# characters, it accepts exactly decimal notation. Java matches enumerated digits faster than a range.
_DECIMAL_CHARS_PATTERN = r"\A[0123456789.eE+ -]*\z"


def parse_double(column: str) -> Column:
    """Parse a decimal string, with optional sign, exponent and surrounding spaces, as a finite double.

    Any other input returns null.
    """
    cast_expr = f"try_cast(if({column} RLIKE r'{_DECIMAL_CHARS_PATTERN}', {column}, NULL) AS double)"
    return F.expr(f"nullif(nullif({cast_expr}, double('inf')), double('-inf'))")


def is_numeric(text: Column) -> Column:
    """Check whether :func:`parse_double` can parse ``text``; never returns null."""
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    return (text.rlike(_DECIMAL_CHARS_PATTERN) & is_finite).eqNullSafe(True)


def parse_numeric_struct(columns: Sequence[str], string_cols: Sequence[str]) -> Column:
    """Cast ``columns``, which include ``string_cols``, to a struct of doubles for all-or-nothing validation.

    The result passes :func:`all_finite` if and only if every string is numeric and every number is finite.
    One regex checks all the strings, which is cheaper than calling :func:`parse_double` on each.
    """
    fields = [f"try_cast({name} AS double) AS {name}" for name in columns]
    return F.expr(
        f"CASE WHEN concat({', '.join(string_cols)}) RLIKE r'{_DECIMAL_CHARS_PATTERN}'"
        f" THEN struct({', '.join(fields)}) END"
    )


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the double columns is null, NaN or infinite; never returns null."""
    condition = " AND ".join(f"abs({name}) < double('inf')" for name in columns)
    return F.expr(f"({condition}) IS TRUE")


def parse_int(column: str) -> Column:
    """Parse up to nine digits, with optional sign and surrounding spaces, as an int; ``6.0`` returns null."""
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A *[+-]?[0-9]{{1,9}} *\z' THEN cast({column} AS int) END"
    )


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null; relies on Spark ordering NaN above infinity."""
    return F.expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def floor_divide(dividend: str, divisor: int) -> Column:
    """Compute exact floor division for any bigint; ``/`` would cast to double."""
    return F.expr(
        f"({dividend}) div {divisor} - if(({dividend}) % {divisor} < 0, 1, 0)"
    )


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Generate a pseudorandom number in [0, 1) that depends only on ``seed`` and ``key_cols``.

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true label; numerically stable for any margin."""
    wrong_class_margin = F.when(label, -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
