"""Tables are broadcast only up to a number of rows and of bytes."""

from pyspark.sql import functions as F

from countylens.llm.common import broadcast_if_small


def test_long_texts_are_not_broadcast(spark):
    df = spark.range(100).select("id", F.repeat(F.lit("é"), 50).alias("url"), F.lit(None).cast("string").alias("rule"))

    def hinted(**bounds):
        return "ResolvedHint" in broadcast_if_small(df, **bounds)._jdf.queryExecution().analyzed().toString()

    assert hinted() and hinted(most_text=10_000)
    assert not hinted(most_text=9_999) and not hinted(most_rows=99)
    assert "ResolvedHint" in broadcast_if_small(df.limit(0))._jdf.queryExecution().analyzed().toString()
