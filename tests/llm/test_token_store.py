import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreflow.llm import dac
from scoreflow.llm.queries import TOKENIZER_NAME, token_store_checksums
from scoreflow.llm.token_store import write_token_store
from scoreflow.llm.tokenizing import WordEncoder, create_text_encoder
from scoreflow.session import create_local_df
from tests.compare import assert_same_rows, rows_of
from tests.llm.made_up import documents, create_documents_df, make_text, read_table_rows

_PIECES = [
    *"aZéÉßÿ×÷İΣς日7 .,!'|<@\t\n\x1c\x85\u00a0\u0301\u0338=",
    "'s",
    "'RE",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_file) -> WordEncoder:
    assert isinstance(create_text_encoder(tokenizer_file.read_text()), WordEncoder)
    return WordEncoder(tokenizer_file.read_text(), max_pieces=20)


@pytest.mark.parametrize("size", [0, 1, 7, 512, 513, 20_000])
@pytest.mark.parametrize("bits", [1, 9, 16, 32])
def test_dac_round_trips_and_supports_random_access(size, bits):
    rng = np.random.default_rng(size + bits)
    ids = (rng.integers(0, 1 << bits, size) >> rng.integers(0, bits, size)).astype(
        np.uint32
    )
    levels = dac.encode(ids)
    positions = rng.permutation(size)
    assert np.array_equal(dac.decode(levels), ids)
    assert np.array_equal(dac.decode_ids_at(levels, positions), ids[positions])
    with pytest.raises(IndexError):
        dac.decode_ids_at(levels, [size])


def test_skewed_ids_use_multiple_levels_and_fewer_bytes_than_fixed_width():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 65_535)
    levels = dac.encode(ids)
    assert len(levels) > 1
    assert sum(len(level.chunks + level.more + level.ranks) for level in levels) < len(
        ids
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_PIECES), max_size=12).map("".join)
        | st.text(max_size=8),
        max_size=4,
    )
)
def test_word_encoder_matches_reference_tokenizer(library, forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_report_reads_back_every_document_in_order(spark, any_source, library):
    rows = sorted(
        rows_of(token_store_checksums(spark, any_source)), key=lambda row: row["start"]
    )
    position = 0
    for row in rows:
        assert row.pop("start") == position
        position += row["n_tokens"]
    sort_keys = [(row["doc_id"] is not None, row["doc_id"] or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)

    expected = []
    for doc in read_table_rows(any_source):
        ids = np.array(
            [*library.encode(doc["text"] or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
                "last_id": 1,
            }
        )
    assert_same_rows(rows, expected)


def test_store_supports_document_reads_and_token_lookup_with_alternate_tokenizer(
    spark, tmp_path, tokenizer_file
):
    bpe_file = tokenizer_file.with_name("byte_bpe_50k.json")
    texts = [make_text(seed, 10 * seed) for seed in range(30)]
    store = write_token_store(
        create_documents_df(spark, documents(*texts)),
        str(tmp_path / "store"),
        bpe_file,
        50_256,
        2_000,
    )
    expected = [
        [*encoding.ids, 50_256]
        for encoding in Tokenizer.from_file(str(bpe_file)).encode_batch(
            texts, False, False
        )
    ]
    assert [row.ids for row in store.documents().orderBy("start").collect()] == expected

    sequence = [token for ids in expected for token in ids]
    valid_positions = [*range(0, len(sequence), 37), len(sequence) - 1]
    lookup_rows = [
        {"position": position}
        for position in [*valid_positions, 0, None, -1, len(sequence)]
    ]
    actual = store.tokens_at(
        create_local_df(spark, lookup_rows, "position long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (position, sequence[position]) for position in sorted(set(valid_positions))
    ]
