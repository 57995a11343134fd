"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of tokenizer files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
