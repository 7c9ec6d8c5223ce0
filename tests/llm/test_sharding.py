import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from scoreflow.llm.queries import balanced_shards
from scoreflow.llm.sharding import assign_shards, place_by_dot_product, write_shards
from scoreflow.session import session_setting
from scoreflow.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of
from tests.llm.made_up import documents, create_documents_df, make_text, read_table_rows


def _has_contiguous_slots(manifest: pd.DataFrame) -> bool:
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )


def test_dot_product_placement_matches_loads_to_remaining_capacity():
    capacity = np.array([[1.0, 0.1, 0.9], [1.0, 0.9, 0.1], [0.1, 9.0, 9.0]])
    shards, remaining_capacity = place_by_dot_product(
        np.array([[0.2, 0.5, 0.0], [0.2, 0.0, 0.5]]), capacity
    )
    assert shards.tolist() == [1, 0] and np.allclose(
        remaining_capacity[:2], [[0.8, 0.1, 0.4], [0.8, 0.4, 0.1]]
    )


def test_report_assigns_each_row_exactly_once(spark, any_source):
    rows = rows_of(balanced_shards(spark, any_source))
    assert _has_contiguous_slots(pd.DataFrame(rows, columns=["shard", "slot"]))
    assert all(0 <= row.pop("shard") < 16 and row.pop("slot") >= 0 for row in rows)
    contents = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_table_rows(any_source)
    ]
    constant_fields = {"law": "bytes", "grown_shard": None}
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text) + 1,
            "text_crc32": zlib.crc32(text),
            "words": len(text.split()),
            **constant_fields,
        }
        for doc_id, text in contents
    ]
    assert_same_rows(rows, expected)


def test_shards_are_balanced_and_colocate_duplicates_regardless_of_partitioning(spark):
    texts = [
        make_text(i % 2500, 5 + i % 2500 % 97).replace(" ", "", i % 2500 % 3 * 40)
        for i in range(3000)
    ]
    first, second = (
        rows_of(
            assign_shards(create_documents_df(spark, documents(*texts), n), 8, 1000)
        )
        for n in (2, 5)
    )
    assert_same_rows(first, second)
    manifest = pd.DataFrame(first).assign(rows=1)
    loads = manifest.groupby("shard")[["size", "words", "rows"]].sum()
    assert (loads.max() / loads.min() < [1.005, 1.05, 1.05]).all()
    assert manifest.groupby("text_crc32").shard.nunique().max() == 1


def test_splits_only_duplicate_groups_larger_than_a_shard(spark):
    texts = (
        [make_text(0, 50)] * 600
        + [""] * 500
        + [make_text(i, 50) for i in range(1, 700)]
    )
    manifest = assign_shards(
        create_documents_df(spark, documents(*texts)), 8
    ).toPandas()
    sizes = manifest.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() / sizes.min() < 1.02
    assert manifest[manifest["size"] == 1].shard.nunique() == 1
    assert sorted(manifest.doc_id) == list(range(len(texts))) and _has_contiguous_slots(
        manifest
    )


def test_write_shards_preserves_rows_in_manifest_order(spark, any_source, tmp_path):
    docs = read_table(spark, any_source, "documents")
    output_dir = tmp_path / "shards"
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        written_df = write_shards(docs, str(output_dir), shards=3)
    assert_same_rows(written_df.drop("shard", "slot"), docs.drop("shard", "slot"))
    assignment_cols = "doc_id", "shard", "slot"
    assert_same_rows(
        written_df.select(*assignment_cols),
        assign_shards(docs, shards=3).select(*assignment_cols),
    )
    for shard_dir in output_dir.glob("shard=*"):
        parts = [
            pq.ParquetFile(path).read(["slot"])
            for path in sorted(shard_dir.glob("*.parquet"))
        ]
        slots = [slot for part in parts for slot in part["slot"].to_pylist()]
        assert slots == list(range(len(slots)))
