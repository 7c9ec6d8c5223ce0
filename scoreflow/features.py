"""Feature schemas: the table columns and event fields that a model uses as inputs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import NumericType, StringType, StructType

from scoreflow.sources.tables import SchemaMismatch
from scoreflow.sources.topics import RECORD_COLUMNS
from scoreflow.wine import (
    FEATURES,
    JSON_NAMES,
    MEASURES,
    TIMESTAMP_FIELD,
    PREDICTION_COLUMN,
)

# Ids, labels, and columns added by scoring and publishing.
_NON_FEATURE_COLUMNS = {
    *(
        "sample_id",
        "quality",
        "batch_id",
        "appended_at",
        "request_id",
        "row_pos",
        "processing_time",
    ),
    *(
        "model_name",
        "model_version",
        "probability",
        "prediction",
        PREDICTION_COLUMN,
        *RECORD_COLUMNS,
    ),
}
# Intermediate columns created during decoding and scoring.
_RESERVED_COLUMNS = {
    "pieces",
    "members",
    "cells",
    "features",
    "complete",
    "valid",
    "fault",
    "margin",
    TIMESTAMP_FIELD.lower(),
}


def member_name(column: str) -> str:
    """Return the case-sensitive JSON field name used for a column in events and requests."""
    return JSON_NAMES.get(column, column)


@dataclass(frozen=True)
class FeatureSchema:
    """A model's ordered input features. ``measures`` are serialized as strings, the rest as numbers."""

    names: tuple[str, ...]
    measures: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType) -> FeatureSchema:
        """Infer features from a table schema in column order, excluding ids, the label and scoring output."""
        fields = [field for field in schema if field.name not in _NON_FEATURE_COLUMNS]
        for field in fields:
            if not isinstance(field.dataType, StringType | NumericType):
                raise SchemaMismatch(
                    f"the feature {field.name} is neither text nor a number"
                )
            if field.name.lower() in _RESERVED_COLUMNS or not re.fullmatch(
                r"[A-Za-z_]\w*", field.name, re.ASCII
            ):
                raise SchemaMismatch(f"{field.name!r} can't be the name of a feature")
        if not fields:
            raise SchemaMismatch("the table has no feature")
        if {field.name for field in fields} == set(FEATURES):
            # Keep feature indices consistent across wine models, regardless of column order.
            fields.sort(key=lambda field: FEATURES.index(field.name))
        string_cols = [
            field.name for field in fields if isinstance(field.dataType, StringType)
        ]
        return cls(tuple(field.name for field in fields), tuple(string_cols))

    @property
    def numbers(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.measures)


WINE_FEATURES = FeatureSchema(FEATURES, MEASURES)
