"""Tests for small-file compaction of the archive between streaming runs."""

import pytest

from flowgauge.jobs.compaction import CompactedArchive
from flowgauge.sources.topic import FolderTopic
from flowgauge.streaming.archive import archive_events
from flowgauge.streaming.consumer import Consumer
from tests.build import at, done, make_records_df
from tests.compare import rows

FIRST, SECOND = at("09:00"), at("09:00", day=1)


@pytest.fixture
def archive(spark, tmp_path):
    return CompactedArchive(spark, str(tmp_path / "event archive"))


@pytest.fixture
def deliver(spark, tmp_path, archive):
    """Provide a function that appends records to the topic and drains it into the archive."""
    topic = FolderTopic(str(tmp_path / "topic"))

    def publish_and_archive(*messages, first_offset=0):
        make_records_df(*messages, first_offset=first_offset).write.parquet(
            topic.path, mode="append"
        )
        consumer = Consumer(spark, topic, "earliest", drain=True)
        archive_events(consumer, archive.path).awaitTermination()

    return publish_and_archive


def sizes(archive):
    return {
        row.event_date: (row.records, row.files)
        for row in archive.inventory().collect()
    }


def offsets(archive):
    return sorted(offset for (offset,) in rows(archive.read(), "msg_offset"))


def test_compaction_rewrites_only_partitions_with_new_records(archive, deliver):
    deliver(*[done("A", FIRST)] * 20, *[done("B", SECOND)] * 3, "not JSON")
    archive.compact(records_per_file=3)
    assert sizes(archive) == {
        FIRST.date(): (20, 7),
        SECOND.date(): (3, 1),
        None: (1, 1),
    }
    files_before = set(archive.read().inputFiles())

    deliver(done("C", FIRST), first_offset=24)
    assert sizes(archive)[FIRST.date()] == (21, 8)
    archive.compact(records_per_file=3)
    assert sizes(archive)[FIRST.date()] == (21, 7)
    files_after = set(archive.read().inputFiles())
    assert files_before & files_after == {
        file for file in files_before if str(FIRST.date()) not in file
    }

    archive.compact(records_per_file=3)
    assert set(archive.read().inputFiles()) == files_after
    assert offsets(archive) == list(range(25))


def test_interrupted_compaction_does_not_lose_or_duplicate_records(
    archive, deliver, tmp_path
):
    for offset in range(2):
        deliver(done("A", FIRST), first_offset=offset)
        archive.compact()
    next(tmp_path.glob("*/_compaction/ledger/version=1/*/_SUCCESS")).unlink()
    assert sizes(archive) == {FIRST.date(): (2, 2)}
    archive.compact()
    assert (sizes(archive), offsets(archive)) == ({FIRST.date(): (2, 1)}, [0, 1])


def test_stream_resumes_after_superseded_files_are_deleted(archive, deliver, tmp_path):
    for offset in range(3):
        deliver(done("A", FIRST), first_offset=offset)
        archive.compact()
        for (file,) in archive.superseded_files().collect():
            (tmp_path / archive.path / file).unlink(missing_ok=True)
    assert offsets(archive) == [0, 1, 2]
    assert len(list(tmp_path.rglob("event_date=*/*.parquet"))) == 1
