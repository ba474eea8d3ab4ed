"""Tests for rendezvous sharding: weighted distribution, stability and slot assignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowgauge.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus


def collect_shard_assignments(spark, *weight_configs):
    columns = (rendezvous_shard(F.col("id"), weights) for weights in weight_configs)
    return spark.range(20_000).select(*columns).collect()


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(row[0] for row in collect_shard_assignments(spark, [1, 0, 3, 6]))
    assert [sizes[shard] for shard in range(4)] == pytest.approx(
        [2000, 0, 6000, 12000], rel=0.06
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    rows = collect_shard_assignments(spark, [1] * 9, [1] * 10, [0] + [1] * 8)
    moved_counts = Counter(
        after_add for before, after_add, _ in rows if after_add != before
    )
    assert moved_counts == {9: pytest.approx(2000, rel=0.06)}
    assert {before for before, _, after_remove in rows if after_remove != before} == {0}


def test_assigns_contiguous_slots_and_preserves_rows_and_columns(spark):
    edge_case_rows = [(3, "again"), (3, "again"), (None, "a"), (None, "b")]
    rows = [*enumerate(EDGE_CASE_TEXTS + ["text"] * 500), *edge_case_rows]
    docs_df = make_corpus(spark, rows).withColumn("slot", F.lit("old"))
    sharded_df = assign_shards(docs_df, [1, 2, 1])
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs_df.drop("slot").collect()
    )
    actual = sharded_df.select("doc_id", "shard", "slot").collect()
    for shard, size in Counter(row.shard for row in actual).items():
        assert sorted(row.slot for row in actual if row.shard == shard) == list(
            range(size)
        )
    assert len({row[:2] for row in actual}) == len({row.doc_id for row in actual})


def test_layout_is_independent_of_shuffle_partitions_and_row_order(spark, tmp_path):
    rows = list(enumerate(["text"] * 300))
    write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), [1] * 4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 37)
    recomputed_df = assign_shards(
        make_corpus(other_session, rows[::-1]), [1] * 4
    ).select(written_df.columns)
    assert sorted(written_df.collect()) == sorted(recomputed_df.collect())


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert assign_shards(make_corpus(spark, []), [1, 1]).isEmpty()
    for weights in [], [0], [1, -1], [float("nan")]:
        with pytest.raises(ValueError):
            rendezvous_shard(F.col("doc_id"), weights)
