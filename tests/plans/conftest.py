import pytest

from shoal.plans.flows import Flow
from shoal.sources.tables import open_tables


@pytest.fixture(scope="package", autouse=True)
def shared_segmentations():
    """Cache `Flow.run` results so that a segmentation shared by several jobs is fitted only once."""
    cache, original_run = {}, Flow.run

    def run_with_cache(flow, spark, source, eps=None, min_samples=None):
        tables = open_tables(spark, source)
        cache_key = flow, type(tables), tables.describe(), eps, min_samples
        if cache_key not in cache:
            cache[cache_key] = original_run(flow, spark, tables, eps, min_samples)
        return cache[cache_key]

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Flow, "run", run_with_cache)
        yield
