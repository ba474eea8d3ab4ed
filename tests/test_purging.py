"""Tests for purging deleted cards from the event history and its metrics."""

import pytest

from flowgauge.jobs import purging, snapshots
from tests.build import at, make_cards_df, created, done, history, moved
from tests.compare import rows

RETAINED_EVENTS = [
    created("A", None),
    moved(" a ", "09:10"),
    done("A", "10:30"),
    done(None, "10:40"),
]
PURGED_EVENTS = [
    created("B", "09:00"),
    moved("B", "08:00"),
    done("B", "10:00"),
    done("é", None),
]
PURGED_EVENTS += [done("B", at(day=1))]
RETAINED_CARD_IDS = "A", "É"


@pytest.fixture
def purge(spark, tmp_path):
    """Return a function that purges a fixed history into `purged`, given the card IDs to retain."""
    events_df = history(*RETAINED_EVENTS, *PURGED_EVENTS)
    snapshots.write_snapshots(events_df, f"{tmp_path}/metrics", snapshots.ALL_METRICS)

    def run_purge(*retained_ids):
        purging.purge(
            events_df,
            f"{tmp_path}/metrics",
            make_cards_df(*retained_ids),
            f"{tmp_path}/purged",
        )
        return f"{tmp_path}/purged"

    return run_purge


def test_purged_metrics_match_full_recomputation(spark, tmp_path, purge):
    output_dir = purge(*RETAINED_CARD_IDS)
    assert rows(purging.read_purged(spark, output_dir)) == rows(
        history(*RETAINED_EVENTS)
    )
    snapshots.write_snapshots(
        history(*RETAINED_EVENTS), f"{tmp_path}/recount", snapshots.ALL_METRICS
    )
    for metric in snapshots.ALL_METRICS:
        expected_df = spark.read.parquet(f"{tmp_path}/recount/{metric}")
        assert rows(spark.read.parquet(f"{output_dir}/{metric}")) == rows(expected_df)
    assert set(rows(purging.compute_daily_metrics(spark, output_dir))) == {
        (None, 1, 1, None, None, None),
        (at().date(), 3, 3, 2, 1, -1),
        (at(day=1).date(), 1, 0, 0, 0, -1),
    }


def test_purge_is_atomic_and_idempotent(spark, tmp_path, purge, monkeypatch):
    def fail(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(purging, "move", fail)
        purge(*RETAINED_CARD_IDS)
    assert [path.name for path in tmp_path.iterdir()] == ["metrics"]

    throughput_df = snapshots.read_throughput(
        spark, f"{purge(*RETAINED_CARD_IDS)}/throughput"
    )
    assert rows(throughput_df, "completed") == [(2,)]
    files_before_retry = set(tmp_path.rglob("*"))
    purge(*RETAINED_CARD_IDS)
    with pytest.raises(ValueError, match="deleted since"):
        purge("É")
    assert set(tmp_path.rglob("*")) == files_before_retry
