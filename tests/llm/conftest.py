"""Checks that apply to every corpus test."""

import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(scope="module", autouse=True)
def portable_and_scalable(scalable_writes):
    """Assert that no broadcast value references the package, which executors may not have."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert b"coinloom" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", checked_broadcast)
        yield
