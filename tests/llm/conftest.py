"""Fixtures for the corpus operators."""

import random

import pytest

from flowforest.llm.plans import PIECE_VOCABULARY
from flowforest.llm.vocabulary import read_scored_pieces, tokenizer_file
from flowforest.runtime import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def generator() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def scored_pieces() -> dict[bytes, float]:
    return read_scored_pieces(tokenizer_file(PIECE_VOCABULARY))


@pytest.fixture
def never_broadcast(like_a_cluster, configure):
    """Force the join strategies used when a corpus is too large to broadcast."""
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
