"""Tests for lookup table balance and stability, and for shard assignment."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pagestrata.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns


@pytest.mark.parametrize(
    "shards, slots", [(1, 2), (7, 7), (64, 65_537), (1_000, 65_537)]
)
def test_slots_are_balanced_across_shards(shards, slots):
    counts = Counter(build_lookup_table(range(shards), slots))
    assert (sorted(counts), counts.total()) == (list(range(shards)), slots)
    assert max(counts.values()) - min(counts.values()) <= 1


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old not in (17, new) for old, new in zip(before, after)) < len(before) / 100
    )
    assert build_lookup_table(reversed(range(64))) == before


@pytest.mark.parametrize("shards, slots", [([], 7), ([1], 9), (range(8), 7)])
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_assigned_by_lookup_table(spark):
    rows = [*EDGE_CASE_TEXTS, {"doc_id": 0}, {}, {}]
    docs = with_clashing_columns(documents(spark, rows))
    lookup_table = build_lookup_table([3, 5, 8], 101)
    sharded_df = assign_shards(docs, [3, 5, 8], 101)
    assert sharded_df.columns == docs.columns
    result = sharded_df.withColumn(
        "hashed", F.xxhash64(F.col("doc_id").cast("string"))
    ).collect()
    assert [row.shard for row in result] == [
        lookup_table[row.hashed % 101] for row in result
    ]
    assert [row.slot for row in result] == ["my slot"] * len(rows)


def test_shards_evenly_without_shuffle_and_partitions_output_by_shard(spark, out):
    sharded_df = assign_shards(spark.range(40_000).toDF("doc_id"), range(4))
    assert (
        "Exchange hash"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    write_shards(sharded_df, out)
    assert len(list(Path(out).glob("shard=*"))) == 4
    sizes = [
        size for _, size in spark.read.parquet(out).groupBy("shard").count().collect()
    ]
    assert sizes == pytest.approx([10_000] * 4, rel=0.04) and sum(sizes) == 40_000
