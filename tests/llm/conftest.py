"""Synthetic sources for the document operators. Every table has extra columns to test name collisions."""

import pytest

from tests.llm.made_up import make_edge_case_documents, make_text, write_source


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    labels = [
        (5, 1, 0),
        (6, 1, 0),
        (6, 1, None),
        (8, None, 0),
        (10, 0, 1),
        (None, 1, 1),
        (404, 0, 0),
        (1, 7, 0),
    ]
    benchmark_items = [
        (10, make_text(2, 30)),
        (10, make_text(2, 30)),
        (9, make_text(2, 14)),
        (None, "ONE!"),
        (2, None),
        (3, " ... "),
    ]
    return write_source(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_documents(),
        [dict(zip(("doc_id", "quality", "toxic"), row)) for row in labels],
        [
            dict(zip(("item_id", "text"), row))
            for row in [*benchmark_items, (4, "and eggs")]
        ],
    )


@pytest.fixture(scope="session")
def no_documents(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(params=["small", "awkward", "no_documents"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)
