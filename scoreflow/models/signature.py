"""Model signatures: the names, order and types of a model's inputs and outputs."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from scoreflow.functions.numbers import finite_or_null, parse_double
from scoreflow.sources.tables import SchemaMismatch
from scoreflow.wine import JSON_NAMES


@dataclass(frozen=True)
class Signature:
    """Input and output schemas. Inputs use JSON field names and match columns case-insensitively, as in Spark."""

    inputs: StructType
    outputs: StructType

    @property
    def column_names(self) -> list[str]:
        """The input names as lowercase table column names."""
        return [name.lower() for name in self.inputs.names]

    def to_json(self) -> str:
        return json.dumps(
            {"inputs": self.inputs.jsonValue(), "outputs": self.outputs.jsonValue()}
        )

    @classmethod
    def from_json(cls, text: str) -> Signature:
        schemas = json.loads(text)
        return cls(
            StructType.fromJson(schemas["inputs"]),
            StructType.fromJson(schemas["outputs"]),
        )

    def check(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatch`` unless ``df`` has a string or numeric column for every input."""
        column_types = {field.name.lower(): field.dataType for field in df.schema}
        allowed_types = StringType | NumericType
        invalid_columns = [
            name
            for name in self.column_names
            if not isinstance(column_types.get(name), allowed_types)
        ]
        if invalid_columns:
            raise SchemaMismatch(
                f"the model needs text or numbers in the columns {', '.join(invalid_columns)}"
            )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Add a ``features`` struct of the inputs, ordered and cast per the signature; invalid values become null."""
        self.check(df)
        string_columns = {
            name.lower() for name, dtype in df.dtypes if dtype == "string"
        }

        def cast_input(field: StructField) -> Column:
            name = field.name.lower()
            number = (
                parse_double(f"`{name}`")
                if name in string_columns
                else finite_or_null(f"double(`{name}`)")
            )
            return number.try_cast(field.dataType).alias(name)

        return df.withColumn("features", F.struct(*map(cast_input, self.inputs)))


WINE_SIGNATURE = Signature(
    StructType([StructField(name, DoubleType()) for name in JSON_NAMES.values()]),
    StructType([StructField("prediction", BooleanType())]),
)
