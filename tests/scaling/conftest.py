import pytest


@pytest.fixture
def in_buckets(monkeypatch, as_if_large):
    """Force bucketed mart builds regardless of the size of the plays table."""
    monkeypatch.setattr("playmart.marts.publishing._WORTH_BUCKETING_BYTES", 0)
