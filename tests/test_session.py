"""Session helpers: broadcasts bounded by size."""

from pyspark.sql import functions as F

from hedonic.session import broadcast_if_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 2000, 1, 4).withColumn("k", F.col("id") % 50)
        side = spark.range(0, 50).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
        small_join = big.join(broadcast_if_small(side, max_rows=100), "k")
        large_join = big.join(broadcast_if_small(side, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(small_join)
        assert "BroadcastHashJoin" not in _plan(large_join)
        # Either way the join result is the same, whole.
        assert small_join.count() == large_join.count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
