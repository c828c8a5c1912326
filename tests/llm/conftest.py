import pytest
from pyspark import cloudpickle

from blockweir.llm import key_matching, words


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Force a small corpus through the large-scale code path: many chunks, many buckets and several shuffles."""
    monkeypatch.setattr(key_matching, "KEYS_PER_BUCKET", 100)
    monkeypatch.setattr(key_matching, "PARCELS_PER_SENDER", 5)
    monkeypatch.setattr(key_matching, "LEAST_KEYS_PER_TASK", 1)
    monkeypatch.setattr(words, "CHUNK_BYTES", 500)


@pytest.fixture
def travels_with_tasks(request):
    """Pickle the test module by value so Spark's Python workers can use its classes without importing it."""
    cloudpickle.register_pickle_by_value(request.module)
    yield
    cloudpickle.unregister_pickle_by_value(request.module)
