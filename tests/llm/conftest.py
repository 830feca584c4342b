from __future__ import annotations

import pytest

from tests.llm.corpus import generate_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "awkward_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, an edge-case corpus with conflicting column names, and an empty one."""
    return request.getfixturevalue(request.param)
