from __future__ import annotations

import os
import random

import pytest

from tallyhouse.llm.tokenization import load_codec


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return load_codec()


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs: no count-based broadcasts, and salted keys."""
    configure({"llm.broadcastRows": 0, "hotKeyRows": 20})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})


@pytest.fixture(params=["small", "as if large"])
def either_size(request):
    if request.param != "small":
        request.getfixturevalue("as_if_large")
