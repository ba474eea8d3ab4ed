"""Tests for the predefined pipeline queries on the sample tables."""

import zlib

import duckdb
import pytest
from flowgauge.llm import queries, tables
from tests.llm.corpora import collect_by_id


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact_copies", "benchmark_overlap"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert sorted(actual_df.collect()) == sorted(expected.fetchall())


def test_shard_layout_covers_every_document(spark, sample_dir):
    layout = collect_by_id(queries.shard_layout(spark, sample_dir))
    for doc in tables.documents(spark, sample_dir).collect():
        row = layout.pop(doc.doc_id)
        text_bytes = doc.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
    assert not layout
