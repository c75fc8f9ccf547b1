"""The salted join returns exactly the plain join, hot keys included."""

from pyspark.sql import functions as F

from basketcast.operators.skew import salted_join


def test_salted_join_equals_plain_join(spark):
    # Item 1 holds a third of the big side's rows.
    big = spark.range(0, 3000).select(
        F.col("id").alias("session"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 40).alias("aid")
    )
    small = spark.range(0, 400).select((F.col("id") % 40).alias("aid"), F.col("id").alias("neighbor"))
    hot = F.array(F.lit(1).cast("bigint"), F.lit(2).cast("bigint"))
    got = salted_join(big, small, "aid", hot, "session", buckets=7)
    want = big.join(small, "aid")
    assert sorted(map(tuple, got.select("aid", "session", "neighbor").collect())) == sorted(
        map(tuple, want.select("aid", "session", "neighbor").collect())
    )
    assert got.count() == want.count()
