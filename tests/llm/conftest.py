import os

import pytest
from tokenizers import Tokenizer

from plumecast.llm import jobs
from plumecast.llm.tokenizing import tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer):
    """Reference encoder that returns the token IDs for a full text using the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_corpus(spark):
    return make_corpus(spark, EDGE_CASE_ROWS)


@pytest.fixture(params=["-1", "10m"])
def any_broadcast_limit(spark, request):
    """Run a test with and without automatic broadcast joins, covering both plans for joining the marker table."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir(samples_root: str) -> str:
    """Sample data directory with 200 documents."""
    return os.path.join(samples_root, "sf0.001")
