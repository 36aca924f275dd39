"""Setting aside rows that a join cannot match."""

from pyspark.sql import functions as F

from hopvault.operators.matching import split_by_match


def test_every_match_is_found_and_few_others(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.concat(F.lit("t"), "id").alias("b"))
    for wanted in (F.col("b") == "none", F.col("a").isNull() | (F.col("a") % 40 == 3)):
        keys = rows.where(wanted)
        maybe, never = split_by_match(rows, keys, "a", "b")
        assert keys.exceptAll(maybe).count() == 0
        assert maybe.count() <= keys.count() + 1_500
        assert maybe.count() + never.count() == 40_000
        assert never.join(keys, "b").count() == 0
