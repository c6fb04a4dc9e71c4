import os
from pathlib import Path

import pytest

from feedloom.llm import jobs

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if jobs.TOKENIZER_SETTING not in os.environ:
        pytest.fail(
            f"Set {jobs.TOKENIZER_SETTING} to the folder that holds the tokenizer files."
        )
    return Path(os.environ[jobs.TOKENIZER_SETTING])


@pytest.fixture(scope="session")
def documents(spark, sample_dir):
    return jobs.read_table(spark, sample_dir, "documents")
