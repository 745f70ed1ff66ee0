"""What families that are trained side by side learn about their common input."""

import time

from reelcast.concurrency import map_concurrently
from reelcast.models import dataset
from tests.sparse_films import make_sparse_dataset


def test_families_side_by_side_summarize_the_labels_and_find_the_bins_once(
    spark, monkeypatch
):
    data, calls = make_sparse_dataset(spark, 50), []

    def slowed(job):
        return (
            lambda *arguments: calls.append(job.__name__)
            or time.sleep(0.3)
            or job(*arguments)
        )

    monkeypatch.setattr(dataset, "column_moments", slowed(dataset.column_moments))
    monkeypatch.setattr(dataset.Bins, "of", slowed(dataset.Bins.of))
    first, second, third = map_concurrently(spark, lambda _: data.bins, range(3))
    assert first is second is third and calls == ["column_moments", "of"]
