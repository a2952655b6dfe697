"""Choosing places that together reach as many people or things as possible."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path

EARTH_KM = 6371.0


def _in_space() -> list[Column]:
    """Kilometres from the centre of the earth along three axes, from longitude and latitude."""
    east, north = F.radians("longitude"), F.radians("latitude")
    return [EARTH_KM * F.cos(north) * F.cos(east), EARTH_KM * F.cos(north) * F.sin(east),
            EARTH_KM * F.sin(north)]


def _apart(a: str, b: str) -> Column:
    """Square of the straight line between two points in space."""
    return sum((F.pow(F.col(a)[i] - F.col(b)[i], 2) for i in range(3)), F.lit(0.0))


def _within_reach(places: DataFrame, chord: float) -> DataFrame:
    """Pairs of a site and a place at most ``chord`` apart, each place its own site as well.

    Space is cut into cubes as wide as the reach, so a site meets only the
    places in its own cube and those around it, also across the poles and the
    date line.
    """
    cube = F.transform("at", lambda x: F.floor(x / chord))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = F.flatten(F.transform(steps, lambda i: F.flatten(F.transform(steps, lambda j: F.transform(
        steps, lambda k: F.array(F.col("cube")[0] + i, F.col("cube")[1] + j, F.col("cube")[2] + k))))))
    sites = places.withColumn("cube", cube).select(
        F.col("place").alias("site"), F.col("at").alias("site_at"), F.explode(around).alias("cube"))
    return (sites.join(places.withColumn("cube", cube), "cube")
            .where(_apart("site_at", "at") <= chord ** 2).select("site", "place", "vehicles"))


def best_sites(located: DataFrame, sites: int, reach_km: float) -> DataFrame:
    """Places chosen one after another, each serving most vehicles that no earlier one serves.

    ``located`` has one row per vehicle with its ``longitude`` and ``latitude``
    in degrees; rows without either are left out. Every place of a vehicle may
    become a site and serves all vehicles up to ``reach_km`` away along a great
    circle. Ties go to the smaller longitude, then latitude. Vehicles are
    counted per place first, so later steps grow with the places, and with how
    many of them lie in reach of each other, not with the vehicles.

    Returns site (from 1), longitude, latitude, vehicles and served_pct, the
    share of all vehicles served so far. It ends early once all are served.
    """
    spark = located.sparkSession
    folder = scratch_path(spark, "tables", "sites", unique=True)
    (located.where("longitude is not null and latitude is not null").groupBy("longitude", "latitude")
     .agg(F.count(F.lit(1)).alias("vehicles"))
     .select(F.struct("longitude", "latitude").alias("place"), F.array(*_in_space()).alias("at"), "vehicles")
     .write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    chord = 2 * EARTH_KM * math.sin(min(reach_km / (2 * EARTH_KM), math.pi / 2))
    _within_reach(places, chord).write.parquet(f"{folder}/reach")
    reach = spark.read.parquet(f"{folder}/reach")
    everyone = places.agg(F.sum("vehicles")).first()[0]
    plan, served = [], 0
    for site in range(1, sites + 1):
        best = (reach.groupBy("site").agg(F.sum("vehicles").alias("vehicles"))
                .orderBy(F.desc("vehicles"), "site").first())
        if best is None:
            break
        served += best["vehicles"]
        plan.append((site, best["site"]["longitude"], best["site"]["latitude"], best["vehicles"],
                     100.0 * served / everyone))
        # The places of a few sites at most, found again by the pairs of those sites.
        chosen = [F.struct(F.lit(x).alias("longitude"), F.lit(y).alias("latitude")) for _, x, y, *_ in plan]
        taken = spark.read.parquet(f"{folder}/reach").where(F.col("site").isin(chosen)).select("place").distinct()
        reach = spark.read.parquet(f"{folder}/reach").join(taken, "place", "left_anti")
    return spark.createDataFrame(
        plan, "site int, longitude double, latitude double, vehicles bigint, served_pct double")
