"""Laws of sharding: whole results, near equal sizes, equal texts together."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.sharding import sharded, write_shards

SCHEMA = "doc_id long, text string, shard string, `a.b` int"


def deal(spark, rows, shards=8):
    table = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], SCHEMA).repartition(5)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    result = sharded(table, shards, size, F.col("text"), F.col("doc_id"))
    assert result.columns == ["doc_id", "text", "a.b", "shard", "slot"]
    found = result.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    slots = defaultdict(list)
    loads = Counter({shard: 0 for shard in range(shards)})
    for r in found:
        slots[r.shard].append(r.slot)
        loads[r.shard] += len((r.text or "").encode()) + 1
    for taken in slots.values():
        assert sorted(taken) == list(range(len(taken)))
    return found, loads


def test_even_sizes_and_groups(spark):
    rows = [(i, f"text {i} " * (i % 50)) for i in range(4000)]
    rows += [(5000 + i, "a passage that many documents share " * 4) for i in range(700)] + [(6000, None), (6001, ""), (6002, "é")]
    found, loads = deal(spark, rows)
    assert max(loads.values()) < 1.03 * min(loads.values())
    shards = defaultdict(set)
    for r in found:
        shards[r.text or ""].add(r.shard)
    assert {len(s) for s in shards.values()} == {1}
    assert {(r.doc_id, r.shard, r.slot) for r in found} == {(r.doc_id, r.shard, r.slot) for r in deal(spark, rows)[0]}


def test_text_larger_than_a_shard_is_divided(spark):
    _, loads = deal(spark, [(i, "same words" if i % 3 else f"other {i}") for i in range(3000)])
    assert max(loads.values()) < 1.1 * min(loads.values())


@pytest.mark.parametrize("rows", [[], [(1, "one")], [(1, "one")] * 3, [(None, None)] * 2 + [(2, "x" * 100_000)]])
def test_small_tables(spark, rows):
    deal(spark, rows)


def test_written_shards_hold_all_records(spark, workdir):
    table = spark.range(100).withColumn("text", F.col("id").cast("string"))
    write_shards(sharded(table, 4, F.lit(1), F.col("text"), F.col("id")), f"{workdir}/shards")
    assert spark.read.parquet(f"{workdir}/shards").select("id").distinct().count() == 100
