"""Key and label expressions for output rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_key() -> Column:
    """Generate a random 32-character lowercase hex id for each row."""
    return F.expr("replace(uuid(), '-', '')")


def stable_key(column: str) -> Column:
    """Hash a business key into a 32-character hex id that is the same each time the row is published."""
    return F.md5(F.col(column).cast("string"))


def to_yes_no(prediction: Column) -> Column:
    """Map false, zero and null to ``no``, and true and non-zero numbers to ``yes``."""
    return F.when(prediction.cast("double") != 0, "yes").otherwise("no")
