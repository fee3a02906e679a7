"""Size-checked broadcasts and scratch folders."""

import os

from stationwise.session import (
    bounded_broadcast,
    checkpoint_root,
    new_output_dir,
    new_scratch_dir,
    scratch_scope,
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = big.join(bounded_broadcast(small, max_rows=10), "k")
        beyond = big.join(bounded_broadcast(small, max_rows=9), "k")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_scratch_scope_removes_only_what_it_made(spark):
    kept = new_output_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with scratch_scope(spark):
        scratch = new_scratch_dir(spark, "scratch")
        spark.range(3).write.parquet(scratch)
        assert os.path.isdir(_local(scratch))
    assert not os.path.exists(_local(scratch))
    assert os.path.isdir(_local(kept))
    assert _local(kept).startswith(_local(checkpoint_root(spark)))


def test_scratch_without_scope_is_kept(spark):
    path = new_scratch_dir(spark, "unscoped")
    spark.range(2).write.parquet(path)
    assert os.path.isdir(_local(path))
