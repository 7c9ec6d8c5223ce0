"""Synthetic test documents: random text and edge cases that every operator must handle."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scoreflow.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ba be do fa gu ha ki la me no pi ra so tu ve wi zo ré ün".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "key words size count rank tag root fingerprint kept quality target taken shard slot start "
    "label content n_words score source_no turn result leader part tie"
).split()


def make_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def documents(
    *texts: str | None, first_id: int = 0, source: str | None = "web"
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column; empty, blank and very long texts; and duplicate texts, rows and ids."""
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "b"),
        (4, "One", "b"),
        (5, make_text(1, 40_000), "a"),
        (6, make_text(2, 80), "B"),
        (6, make_text(2, 80), "B"),
        (7, make_text(2, 80), "é"),
        (8, make_text(3, 70), None),
        (8, make_text(4, 90), "a"),
        (None, make_text(5, 60), "b"),
        (None, None, None),
        (
            -9,
            "ÉCOLE École 日本語\u00a0😀 a\x00b #<>\nsame line\n \n \nsame line\nsame line\r\n"
            + make_text(3, 70),
            "a",
        ),
        (2**62, "x" * 30_000, "b"),
        (10, "spam and eggs " * 40, "b"),
    ]
    return [dict(zip(("doc_id", "text", "source"), row)) for row in rows]


def create_documents_df(spark, rows: list[dict], num_partitions: int = 3):
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_clashing_columns(docs):
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def write_source(
    folder: Path, docs: list[dict], labels: list[dict] = (), benchmark: list[dict] = ()
) -> str:
    """Write the reports' three input tables to ``folder`` as Parquet and return its path."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            {"doc_id": long_type, "text": string_type, "source": string_type},
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(list(rows), pa.schema(schema))
        for column in (column for column in CLASHING_NAMES if column not in schema):
            table = table.append_column(
                column, pa.array([f"own {column}"] * len(rows), string_type)
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(source: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()
