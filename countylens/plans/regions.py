"""Unemployment jumps seen on the map: counties beside their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.operators.correlation import complete_rows
from countylens.operators.neighbours import nearest_neighbours, on_earth
from countylens.operators.positions import with_global_position
from countylens.plans.shocks import shock_from_tables
from countylens.session import checkpointed
from countylens.sources.readers import Tables

NEIGHBOURS = 5


def located_changes(shocks: DataFrame) -> DataFrame:
    """Counties with a change and a place on the map."""
    return shocks.filter(complete_rows(["change"]) & on_earth()).select("county_fips", "change", "latitude", "longitude")


def beside_neighbours(changes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each county's change beside the mean change of its ``k`` nearest counties.

    A county alone on the map has no neighbours and NULL in their columns.
    """
    changes = checkpointed(changes)
    links = nearest_neighbours(changes, "county_fips", k)
    others = changes.select(F.col("county_fips").alias("neighbour"), F.col("change").alias("other"))
    around = links.join(others, "neighbour").groupBy("county_fips").agg(
        F.count("*").cast("int").alias("neighbours"), F.max("km").alias("farthest_km"), F.avg("other").alias("neighbour_change"))
    return changes.join(around, "county_fips", "left").select(
        "county_fips", "change", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "farthest_km", "neighbour_change",
        F.round(F.col("change") - F.col("neighbour_change"), 6).alias("difference"))


def spatial_clustering(changes: DataFrame, k: int = NEIGHBOURS, deals: int = 1000) -> DataFrame:
    """Moran's I of the changes over each county's ``k`` nearest, and how often chance reaches it.

    The changes are dealt out to the counties anew ``deals`` times, in an order
    that a hash of county and deal gives.  Deal 0 leaves each where it is.  One
    task sorts the counties of a deal.  The result is one row; with fewer than
    two counties, or when all changes are equal, only ``n`` is filled.
    """
    changes = checkpointed(changes)
    total = changes.agg(F.count("*").alias("n"), F.avg("change").alias("mean"), F.min("change").alias("low"),
                        F.max("change").alias("high")).first()
    varied = total.n > 1 and total.high > total.low
    places = checkpointed(with_global_position(changes, ["county_fips"], "place").select(
        "county_fips", "place", (F.col("change") - F.lit(total.mean)).alias("z")))
    seat = places.select(F.col("county_fips").alias("neighbour"), F.col("place").alias("other"))
    weight = F.lit(1.0 / max(1, min(k, total.n - 1)))
    links = nearest_neighbours(changes, "county_fips", k).join(places, "county_fips").join(seat, "neighbour").select("place", "other")

    turn = F.when(F.col("deal") == 0, F.col("place")).otherwise(F.xxhash64("county_fips", "deal"))
    order = Window.partitionBy("deal").orderBy(turn, "county_fips")
    dealt = checkpointed(places.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals)))).select(
        "deal", "z", F.row_number().over(order).cast("long").alias("place")))
    beside = dealt.select("deal", F.col("place").alias("other"), F.col("z").alias("other_z"))
    products = dealt.join(links, "place").join(beside, ["deal", "other"]).groupBy("deal").agg(
        F.sum(F.col("z") * F.col("other_z") * weight).alias("products"))
    squares = places.agg(F.sum(F.col("z") ** 2)).first()[0] if varied else None
    found = products.select("deal", (F.col("products") / F.lit(squares).cast("double")).alias("i")).agg(
        F.max(F.when(F.col("deal") == 0, F.col("i"))).alias("morans_i"), F.collect_list(F.when(F.col("deal") > 0, F.col("i"))).alias("chance"))
    reached = F.size(F.filter("chance", lambda i: i >= F.col("morans_i") - 1e-9)) / F.lit(float(deals))
    return found.select(F.lit(total.n).cast("long").alias("n"), "morans_i",
                        F.lit(-1.0 / (total.n - 1) if varied else None).cast("double").alias("expected"),
                        F.when(F.col("morans_i").isNotNull(), reached).alias("p_value"))


def shock_spatial_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Job: whether large jumps cluster in parts of the country."""
    return spatial_clustering(located_changes(shock_from_tables(Tables(spark, base))))


def neighbour_shock_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Job: which jumps are regional and which stand out from their surroundings."""
    return beside_neighbours(located_changes(shock_from_tables(Tables(spark, base))))
