import pytest

from riskloom.llm import line_dedup, words
from riskloom.operators import lookup


@pytest.fixture(autouse=True)
def small_jobs(monkeypatch, set_conf):
    monkeypatch.setattr(line_dedup, "COUNTERS", 1 << 14)
    set_conf("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def large_data_paths(monkeypatch, set_conf):
    """Force the large-data code paths on small tables: shuffle joins and many chunks per task."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(words, "CHUNK_BYTES", 3000)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
