"""Global numbering against Python's sort, and its plan."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from linework.operators import ordering


def test_numbering_matches_sorted_with_hot_value(spark):
    rnd = random.Random(7)
    vals = [0] * 3000 + [rnd.randint(-2**31, 2**31 - 1) for _ in range(2000)] + [2**31 - 1, -2**31]
    df = spark.createDataFrame([(v,) for v in vals], "value int")
    got = [tuple(r) for r in ordering.sort_and_number(df, "value").collect()]
    assert got == [(i + 1, v) for i, v in enumerate(sorted(vals))]


def test_small_chunks_spread_hot_values(spark):
    vals = [5] * 1000 + [1, 9]
    df = spark.createDataFrame([(v,) for v in vals], "value int")
    pos = ordering.value_positions(df, "value")
    rows = ordering.expand_positions(pos, "value", chunk=64, partitions=4)
    assert [tuple(r) for r in rows.collect()] == [(i + 1, v) for i, v in enumerate(sorted(vals))]


def test_strings_sort_by_bytes(spark):
    vals = ["b", "a", "", "B", "a ", "a\t", "a", "é", "z"]
    df = spark.createDataFrame([(v,) for v in vals], "line string")
    got = [r["line"] for r in ordering.sort_and_number(df, "line", out="pos").collect()]
    assert got == sorted(vals, key=lambda s: s.encode("utf-8"))


def test_empty_input(spark):
    df = spark.createDataFrame([], "value int")
    assert ordering.sort_and_number(df, "value").collect() == []


def test_plan_has_no_single_partition_exchange_of_rows(spark):
    df = spark.range(1000).selectExpr("cast(id % 17 as int) as value")
    plan = ordering.sort_and_number(df, "value")._jdf.queryExecution().executedPlan().toString()
    # The only single-partition step is over the per-bucket totals.
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), max_size=60))
def test_positions_are_exact(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "value int")
    got = {r["value"]: (r["n"], r["first_row"], r["last_row"]) for r in ordering.value_positions(df, "value").collect()}
    s = sorted(vals)
    for v in set(vals):
        first = s.index(v) + 1
        assert got[v] == (s.count(v), first, first + s.count(v) - 1)


def test_frequent_value_is_spread_evenly_and_stays_in_order(spark):
    vals = [7] * 20_000 + list(range(20_000))
    df = spark.createDataFrame([(v,) for v in vals], "value int").repartition(5)
    for rows in (ordering.sort_and_number(df, "value"), ordering.global_sort(df, "value")):
        parts = rows.rdd.map(lambda r: r["value"]).glom().collect()
        assert [v for part in parts for v in part] == sorted(vals)
        assert max(map(len, parts)) <= 1.05 * len(vals) / len(parts)


def test_sorting_alone_parts_a_frequent_value(spark):
    df = spark.createDataFrame([(7 if i % 2 else i,) for i in range(40_000)], "value int").repartition(5)
    # Keep the sort's partitions apart: these few rows would fit in one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = [len(p) for p in ordering.global_sort(df, "value").rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(parts) == 4 and max(parts) <= 0.35 * 40_000
