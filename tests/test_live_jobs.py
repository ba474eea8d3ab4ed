"""Tests for streaming jobs across micro-batches: late events, restarts and failure recovery."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowgauge.functions.settings import query_setting
from flowgauge.jobs.publishing import publish
from flowgauge.jobs.snapshots import read_throughput
from flowgauge.model import CYCLE_SCHEMA, EVENT_SCHEMA, RECORD_SCHEMA
from flowgauge.scale.hot_keys import salt_bucket_count
from flowgauge.sources.codec import decode_events
from flowgauge.sources.files import read_parquet, stream_parquet
from flowgauge.sources.topic import FolderTopic
from flowgauge.streaming import archive, cards, cycles, throughput, wip
from flowgauge.streaming.catch_up import catch_up_weekly
from flowgauge.streaming.consumer import Consumer
from tests.build import (
    Card,
    make_arrow_table,
    as_records,
    at,
    make_cards_df,
    created,
    done,
    history,
    moved,
)
from tests.compare import rows


class StreamingJobHarness:
    """Provide a folder-backed input topic and an output directory for one streaming job."""

    def __init__(self, spark, folder):
        self.inbox = folder / "topic"
        self.out = str(folder / "out")
        self.commits = folder / "out" / "_checkpoint" / "commits"
        self.consumer = Consumer(
            spark, FolderTopic(str(self.inbox)), "earliest", drain=True
        )
        self.offset = 0
        self.inbox.mkdir()

    def deliver(self, *messages):
        self.append(*as_records(messages, self.offset))

    def append(self, *records):
        temp_path = self.inbox / "_draft"
        pq.write_table(make_arrow_table(records, RECORD_SCHEMA), temp_path)
        temp_path.rename(self.inbox / f"{self.offset}.parquet")
        self.offset += len(records)

    def run(self, job, *messages):
        """Deliver messages, start the job from its checkpoint and wait until it has caught up."""
        if messages:
            self.deliver(*messages)
        query = job(self.consumer, self.out)
        query.awaitTermination()
        return query

    def wait_for(self, query):
        """Block until a running query has processed all delivered records.

        Waits twice because the first call may return based on a poll from before the delivery.
        """
        for _ in range(2):
            query.processAllAvailable()

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after a micro-batch write."""
        last_batch_id = max(
            self.commits.glob("[0-9]*"), key=lambda path: int(path.stem)
        ).stem
        for path in [
            *self.commits.glob(f"{last_batch_id}*"),
            *self.commits.glob(f".{last_batch_id}*"),
        ]:
            path.unlink()


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def read_hourly_throughput(spark, harness):
    return rows(read_throughput(spark, harness.out), "window_start", "completed")


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


class TestThroughput:
    def test_counts_late_events_until_window_is_finalized(self, spark, rig):
        job = throughput.store_throughput
        rig.run(job, done("A", "09:10"), "not JSON", done("B", "10:05"))
        assert read_hourly_throughput(spark, rig) == []
        rig.run(job, done("C", "09:20"), done("D", "10:10"))
        assert read_hourly_throughput(spark, rig) == [(at("09:00"), 2)]
        rig.run(job, done("E", "09:30"), done("F", "12:00"))
        rig.lose_last_commit()
        rig.run(job)
        assert read_hourly_throughput(spark, rig) == [
            (at("09:00"), 2),
            (at("10:00"), 2),
        ]

    def test_only_completions_advance_watermark(self, spark, rig):
        rig.run(throughput.store_throughput, done("A", "09:10"), created("B", "15:00"))
        assert read_hourly_throughput(spark, rig) == []

    def test_latest_offsets_skip_backlog_only_on_first_start(self, spark, rig):
        rig.consumer = replace(rig.consumer, start="latest")
        rig.run(throughput.store_throughput, done("A", "09:10"))
        rig.run(throughput.store_throughput, done("B", "09:20"), done("C", "11:00"))
        assert read_hourly_throughput(spark, rig) == [(at("09:00"), 1)]

    def test_restart_ignores_starting_offsets(self, spark, rig):
        rig.run(throughput.store_throughput, done("A", "09:10"))
        rig.consumer = replace(rig.consumer, start="latest")
        rig.run(throughput.store_throughput, done("B", "09:20"), done("C", "11:00"))
        assert read_hourly_throughput(spark, rig) == [(at("09:00"), 2)]

    def test_catch_up_resumes_from_previous_run(self, spark, rig):
        for batch in ([done("A", "09:10")], [done("B", "09:20"), done("C", "11:00")]):
            rig.deliver(*batch)
            catch_up_weekly(rig.consumer, throughput.store_throughput, rig.out)
        assert read_hourly_throughput(spark, rig) == [(at("09:00"), 2)]

    def test_updates_contain_only_changed_windows(self, spark, rig):
        rig.run(throughput.track_throughput, done("A", "09:55"), done("B", "10:01"))
        table = throughput.throughput_table(spark, rig.out)
        version = table.next_version()
        rig.run(throughput.track_throughput, done("C", "10:00"))
        changes_df = spark.read.parquet(f"{rig.out}/version={version}/attempt=0")
        assert rows(changes_df) == [(at("10:00"), at("11:00"), 2)]
        assert rows(table.read().drop("window_end")) == [
            (at("09:00"), 1),
            (at("10:00"), 2),
        ]

    def test_running_query_processes_new_records(self, spark, rig):
        query = throughput.store_throughput(replace(rig.consumer, drain=False), rig.out)
        try:
            rig.deliver(done("A", "09:00"), done("B", "11:00"))
            rig.wait_for(query)
        finally:
            query.stop()
        assert read_hourly_throughput(spark, rig) == [(at("09:00"), 1)]

    def test_deduplicates_across_restarts_and_evicts_expired_state(self, spark, rig):
        job = throughput.store_distinct_throughput
        event = done("A", "09:00", "A-3")
        rig.run(job, event, event, done("B", "09:50"), done("B", "09:50"))
        query = rig.run(
            job, event, done("A", "09:01", "A-3"), done("C", "12:00", "C-3")
        )
        assert read_hourly_throughput(spark, rig) == [(at("09:00"), 4)]
        assert count_state_rows(query) == 1

    def test_counts_completion_in_four_sliding_windows_for_its_board(self, spark, rig):
        job = partial(
            throughput.track_board_throughput,
            cards=make_cards_df(Card("A", board_id=7)),
        )
        rig.run(job, done("A", "18:00"), done("unlisted", "18:00"))
        counts_df = throughput.board_throughput_table(spark, rig.out).read()
        window_starts = ["00:00", "06:00", "12:00", "18:00"]
        assert rows(counts_df) == [
            (7, at(start), at(start, day=1), 1) for start in window_starts
        ]

    def test_counts_late_completion_once_in_open_board_windows(self, spark, rig):
        job = partial(
            throughput.track_board_throughput,
            cards=make_cards_df("A"),
            slide="12 hours",
        )
        rig.run(job, done("A", "13:00"), done("unlisted", at("00:10", day=1)))
        rig.run(job, done("A", "14:00"))
        rig.lose_last_commit()
        rig.run(job)
        counts_df = throughput.board_throughput_table(spark, rig.out).read()
        assert rows(counts_df, "window_start", "completed") == [
            (at("00:00"), 1),
            (at("12:00"), 2),
        ]

    def test_running_query_refreshes_card_lookup(self, spark, rig, tmp_path):
        cards_path = str(tmp_path / "cards")
        make_cards_df(Card("old", board_id=1)).write.parquet(cards_path)
        consumer = replace(rig.consumer, drain=False)
        cards_df = spark.read.parquet(cards_path)
        query = throughput.track_board_throughput(consumer, rig.out, cards_df)
        try:
            make_cards_df(Card("new", board_id=2)).write.parquet(
                cards_path, mode="append"
            )
            for card_id in ("new", "old"):
                rig.deliver(done(card_id, "09:00"))
                rig.wait_for(query)
        finally:
            query.stop()
        counts_df = throughput.board_throughput_table(spark, rig.out).read()
        assert set(rows(counts_df, "board_id")) == {(1,), (2,)}


class TestCycles:
    def test_joins_events_in_either_order_and_evicts_expired_state(self, spark, rig):
        job = cycles.store_cycle_times
        rig.run(
            job, created("A", "09:00"), done("B", "09:05"), created("slow", "09:00")
        )
        rig.run(job, done("A", "10:00"), created("B", "09:01"))
        after_expiry = at("09:00", day=30)
        query = rig.run(job, done("slow", after_expiry), created("C", after_expiry))
        cycles_df = read_parquet(spark, rig.out, CYCLE_SCHEMA)
        assert rows(cycles_df, "card_id", "cycle_minutes") == [("A", 60.0), ("B", 4.0)]
        assert count_state_rows(query) == sum(cycles.SALT_BUCKETS.values())

    @pytest.mark.usefixtures("nothing_is_small")
    def test_salts_hot_key_creations_without_replicating_them(self, spark, rig):
        rig.run(cycles.store_cycle_times, *[created("A", "09:00")] * 4000)
        query = rig.run(cycles.store_cycle_times, done("A", "09:05"))
        assert read_parquet(spark, rig.out, CYCLE_SCHEMA).count() == 4000
        assert count_state_rows(query) == 4000 + salt_bucket_count(spark)

    def test_salts_key_that_becomes_hot_after_first_run(self, spark, rig):
        rig.run(cycles.store_cycle_times, created("A", "09:00"))
        rig.run(cycles.store_cycle_times, *[done("A", "09:05")] * 4000)
        cycles_df = read_parquet(spark, rig.out, CYCLE_SCHEMA)
        rows_per_task = [
            count for _, count in rows(cycles_df.groupBy(F.input_file_name()).count())
        ]
        assert sum(rows_per_task) == 4000 and len(rows_per_task) > 2

    def test_updates_daily_percentiles_incrementally(self, spark, rig):
        job = partial(cycles.track_cycle_percentiles, target_minutes=60)
        rig.run(
            job, *(created(card_id, "09:00") for card_id in "ABCD"), done("A", "09:10")
        )
        rig.run(job, done("B", "10:00"), done("C", "11:00"), done("D", "12:00"))
        percentiles_df = cycles.read_cycle_percentiles(spark, rig.out)
        assert rows(percentiles_df) == [(at().date(), 4, 50.0, 60.0, 180.0, 180.0)]


class TestTables:
    def test_late_event_updates_subsequent_wip_levels_exactly_once(self, spark, rig):
        rig.run(
            wip.track_wip, moved("A", "08:00"), moved("B", "10:00"), done("A", "12:00")
        )
        rig.run(wip.track_wip, moved("C", "09:30"))
        rig.lose_last_commit()
        rig.run(wip.track_wip)
        wip_levels = rows(wip.wip_table(spark, rig.out).read(), "window_start", "wip")
        assert wip_levels == [
            (at("08:00"), 1),
            (at("09:00"), 2),
            (at("10:00"), 3),
            (at("12:00"), 2),
        ]

    def test_older_event_does_not_overwrite_card_status(self, spark, rig):
        rig.run(cards.track_card_state, done("A", "12:00"), created("B", "08:00"))
        rig.run(cards.track_card_state, moved("A", "10:00"), created("A", "09:00"))
        rig.lose_last_commit()
        rig.run(cards.track_card_state)
        assert rows(cards.read_card_state(spark, rig.out)) == [
            ("A", "done", at("12:00"), at("09:00"), at("12:00"), 3),
            ("B", "todo", at("08:00"), at("08:00"), None, 1),
        ]

    def test_archives_each_record_once_partitioned_by_event_date(
        self, spark, rig, tmp_path
    ):
        rig.run(archive.archive_events, done("A", at(day=20)), "not JSON")
        rig.run(archive.archive_events, created("A", "23:59"))
        rig.lose_last_commit()
        rig.run(archive.archive_events)
        archived_rows = rows(
            archive.read_archive(spark, rig.out), "msg_offset", "event_date"
        )
        assert archived_rows == [(0, at(day=20).date()), (1, None), (2, at().date())]
        assert (tmp_path / "out" / "event_date=2026-01-01").is_dir()

    def test_catch_up_reads_new_records_regardless_of_append_time(self, spark, rig):
        first_record = 0, 5, at("09:00:01"), None, "x"
        later_records = (0, 6, at("09:00:01"), None, "x"), (
            1,
            5,
            at("09:00"),
            None,
            "x",
        )
        for batch in [first_record], [*later_records, (0, 2, at("10:00"), None, "x")]:
            rig.append(*batch)
            catch_up_weekly(rig.consumer, archive.archive_events, rig.out)
        archived_rows = rows(
            archive.read_archive(spark, rig.out), "partition_no", "msg_offset"
        )
        assert archived_rows == [(0, 2), (0, 5), (0, 6), (1, 5)]

    def test_archive_file_count_does_not_grow_with_input_tasks(self, spark, rig):
        for _ in range(8):
            rig.deliver(*(done("A", at(day=day)) for day in range(5)))
        rig.run(archive.archive_events)
        assert len(archive.read_archive(spark, rig.out).inputFiles()) == 5

    def test_archive_splits_skewed_date_partition_across_tasks(self, spark, rig):
        for _ in range(8):
            rig.deliver(*[done("A", "09:00")] * 500)
        with query_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k"
        ):
            rig.run(archive.archive_events)
        assert len(archive.read_archive(spark, rig.out).inputFiles()) > 1

    def test_micro_batch_updates_only_affected_cards(self, spark, rig):
        rig.run(
            cards.track_card_state, *(created(f"C{i}", "09:00") for i in range(2000))
        )
        [state] = rig.run(
            cards.track_card_state, done("C7", "10:00")
        ).lastProgress.stateOperators
        assert (state.numRowsTotal, state.numRowsUpdated) == (2000, 1)
        assert spark.read.parquet(f"{rig.out}/version=1").count() == 1

    def test_restarted_replay_publishes_only_new_rows(self, spark, tmp_path):
        source_path = str(tmp_path / "events")
        topic = FolderTopic(str(tmp_path / "replayed"))
        events = [created("A", "09:00:00.000001"), done("A", "10:00")]
        for event in events:
            history(event).write.parquet(source_path, mode="append")
            stream_df = stream_parquet(spark, source_path, EVENT_SCHEMA)
            query = archive.publish_stream(
                stream_df, topic, str(tmp_path / "progress"), drain=True
            )
            query.awaitTermination()
        assert rows(decode_events(topic.read(spark))) == events
        with pytest.raises(ValueError, match="belongs to a stream"):
            publish(history(*events), topic)


class TestAlerts:
    def test_alerts_once_when_inactive_card_passes_deadline(self, spark, rig):
        job = partial(cards.raise_sla_alerts, target_minutes=60)

        def read_alerts():
            return rows(cards.read_sla_alerts(spark, rig.out))

        rig.run(
            job,
            created("silent", "09:00"),
            created("quick", "09:00"),
            created("X", "10:10"),
        )
        assert read_alerts() == []
        rig.run(job, done("quick", "10:00"), done("X", "10:10:01"))
        assert read_alerts() == [("silent", at("09:00"), at("10:00"))]
        rig.run(
            job,
            created("silent", "08:00"),
            done("silent", "11:00"),
            created("late", "07:00"),
        )
        rig.lose_last_commit()
        rig.run(job)
        assert read_alerts() == [
            ("late", at("07:00"), at("08:00")),
            ("silent", at("09:00"), at("10:00")),
        ]

    def test_earlier_creation_updates_deadline_and_writes_only_affected_cards(
        self, spark, rig
    ):
        job = partial(cards.raise_sla_alerts, target_minutes=60)
        rig.run(
            job,
            *(created(card_id, "09:00") for card_id in ("met", "missed", "untouched")),
        )
        rig.run(
            job,
            created("met", "07:00"),
            done("met", "07:30"),
            created("missed", "07:00"),
        )
        assert spark.read.parquet(f"{rig.out}/clocks/version=1").count() == 2
        rig.run(job, done("other", "12:00"))
        assert rows(cards.read_sla_alerts(spark, rig.out), "card_id", "due_at") == [
            ("missed", at("08:00")),
            ("untouched", at("10:00")),
        ]

    def test_burst_spans_restarts_and_is_written_after_it_ends(self, spark, rig):
        job = partial(cards.store_flapping_bursts, min_moves=3)
        first, *rest = (
            moved("A", at("09:00") + timedelta(minutes=10 * n)) for n in range(3)
        )

        def read_bursts():
            return rows(read_parquet(spark, rig.out, cards.BURST_SCHEMA))

        rig.run(job, first, moved("calm", "09:00"))
        rig.run(job, *rest, moved("calm", "09:39:59"))
        assert read_bursts() == []
        rig.run(job, moved("calm", "09:40"))
        assert read_bursts() == [("A", at("09:00"), at("09:20"), 3)]
