"""Skew-safe joins equal plain joins, and split a hot key across salts."""

import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators.skew import SALT, _salted, hot_keys, skew_safe_join


def tables(spark, seed=3):
    rng = random.Random(seed)
    # A third of the big side's rows share one key; a few rows have no key.
    big = [("hot" if rng.random() < 0.35 else (None if rng.random() < 0.05 else f"k{rng.randrange(40)}"), i)
           for i in range(3000)]
    small = [(k, j) for j, k in enumerate(["hot", "hot", None] + [f"k{i}" for i in range(0, 60, 2)])]
    return (spark.createDataFrame(big, "key string, b int"), spark.createDataFrame(small, "key string, s int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_small_inputs_take_the_plain_join(spark, how):
    big, small = tables(spark)
    got = sorted(map(tuple, skew_safe_join(big, small, "key", how).collect()), key=repr)
    assert got == sorted(map(tuple, big.join(small, "key", how).collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_equals_plain_join(spark, how):
    big, small = tables(spark)
    got = sorted(map(tuple, skew_safe_join(big, small, "key", how, partitions=8, min_hot_rows=10).collect()), key=repr)
    want = sorted(map(tuple, big.join(small, "key", how).collect()), key=repr)
    assert got == want


def test_hot_key_is_found_and_spread(spark):
    big, _ = tables(spark)
    keyed = big.where(F.col("key").isNotNull())
    hot = hot_keys(keyed, "key", 8, keyed.count() // 8)
    rows = hot.collect()
    assert [r.key for r in rows] == ["hot"] and rows[0]._salts >= 3
    spread = _salted(big.where(F.col("key") == "hot"), "key", hot).groupBy(SALT).count().collect()
    assert len(spread) == rows[0]._salts
    assert max(r["count"] for r in spread) < 2 * min(r["count"] for r in spread)
