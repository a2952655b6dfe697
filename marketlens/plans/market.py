"""Electric-vehicle market sizing over vehicle registrations.

All rankings and counts run on the clean vehicle table of
:func:`clean_registrations`: complete rows, each vehicle once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import distributions as dist
from marketlens.operators import coverage, growth, profile, ranking, sketches
from marketlens.session import scratch_path
from marketlens.sources import load_registrations as _load_registrations
from marketlens.sources import read_table

LAST_COMPLETE_YEAR = 2023
FORECAST_YEARS = (2024, 2029)
CHARGING_SITES, CHARGING_REACH_KM = 10, 25.0
BATTERY = "Battery Electric Vehicle (BEV)"


def clean_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete registration rows, one per vehicle."""
    return _load_registrations(spark, base_dir).valid


def load_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean registrations and their quarantine; returns the clean table."""
    return _load_registrations(spark, base_dir).written("registrations")


def registration_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw registrations, with the row count."""
    return profile.null_counts(read_table(spark, base_dir, "registrations"), with_rows=True)


def registrations_by_model_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles per model year: the adoption curve."""
    return ranking.counts_by(clean_registrations(spark, base_dir), ["model_year"])


def ev_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles and percentage share per electric vehicle type."""
    counts = ranking.counts_by(clean_registrations(spark, base_dir), ["electric_vehicle_type"])
    # One row per type: the global window runs over a handful of rows.
    total = F.sum("vehicles").over(Window.partitionBy())
    return counts.select(F.col("electric_vehicle_type").alias("ev_type"), "vehicles",
                         (F.lit(100.0) * F.col("vehicles") / total).alias("pct"))


def top_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten makes with most vehicles."""
    return ranking.top_values(clean_registrations(spark, base_dir), "make", 10)


def top_county_city_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten largest county-city pairs within the three largest counties."""
    return ranking.drilldown_count(clean_registrations(spark, base_dir), "county", "city")


def top_make_model_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most registered make-model pairs within the three largest makes."""
    return ranking.drilldown_count(clean_registrations(spark, base_dir), "make", "model")


def top_make_model_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten make-model pairs with the highest mean range within the three largest makes."""
    return ranking.drilldown_mean(clean_registrations(spark, base_dir), "make", "model",
                                  "electric_range")


def top_county_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vehicle of the three counties with most vehicles."""
    return ranking.keep_top_groups(clean_registrations(spark, base_dir), "county", 3)


def range_by_model_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles and mean electric range per model year."""
    return clean_registrations(spark, base_dir).groupBy("model_year").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("electric_range").alias("mean_range"))


def completed_ranges(vehicles: DataFrame) -> DataFrame:
    """Vehicles with missing electric ranges filled from the nearest model year of the same model.

    A range of 0 is missing. It becomes the mean known range of vehicles with
    the same make, model and vehicle type in the nearest model year that has
    any, the earlier of two equally near; ``filled_from`` is that year. Without
    such a year the range is null.
    """
    same, known = ["make", "model", "electric_vehicle_type"], F.col("electric_range") > 0
    years = vehicles.groupBy(*same, "model_year").agg(
        F.avg(F.when(known, F.col("electric_range"))).alias("mean"))
    # One row per model and year, however many vehicles there are.
    there = F.when(F.col("mean").isNotNull(), F.struct("model_year", "mean"))
    order = Window.partitionBy(*same).orderBy("model_year")
    earlier = F.last(there, True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first(there, True).over(order.rowsBetween(0, Window.unboundedFollowing))
    years = years.select(*same, "model_year", earlier.alias("earlier"), later.alias("later"))
    sooner = (F.col("model_year") - F.col("earlier.model_year")
              <= F.col("later.model_year") - F.col("model_year"))
    nearest = F.when(F.col("later").isNull() | sooner, F.col("earlier")).otherwise(F.col("later"))
    filled = years.select(*same, "model_year", nearest.alias("nearest"))
    return vehicles.join(filled, [*same, "model_year"]).select(
        "dol_vehicle_id", "model_year",
        F.when(known, F.col("electric_range")).otherwise(F.col("nearest.mean")).alias("electric_range"),
        F.when(~known, F.col("nearest.model_year")).alias("filled_from"))


def electric_range_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vehicle's electric range, researched or filled in.

    Writes the table and, beside it, the mean range per model year before and
    after filling (see `range_progress`).
    """
    folder = scratch_path(spark, "tables", "electric_ranges", unique=True)
    completed_ranges(clean_registrations(spark, base_dir)).write.parquet(f"{folder}/vehicles")
    found = spark.read.parquet(f"{folder}/vehicles")
    range_progress(found).write.parquet(f"{folder}/by_model_year")
    return found


def range_progress(completed: DataFrame) -> DataFrame:
    """Per model year: vehicles, and those with a range and their mean before and after filling."""
    before = F.when(F.col("filled_from").isNull(), F.col("electric_range"))
    return completed.groupBy("model_year").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count(before).alias("known"),
        F.avg(before).alias("mean_before"), F.count("electric_range").alias("known_or_filled"),
        F.avg("electric_range").alias("mean_after"))


def range_progress_by_model_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean electric range per model year, before and after filling in missing ranges."""
    return range_progress(completed_ranges(clean_registrations(spark, base_dir)))


def vehicle_places(vehicles: DataFrame) -> DataFrame:
    """Longitude and latitude of each vehicle whose location reads ``POINT (longitude latitude)``."""
    number = r"([+-]?[0-9]+(?:\.[0-9]*)?)"
    parts = [F.regexp_extract("vehicle_location", rf"^\s*POINT\s*\(\s*{number}\s+{number}\s*\)\s*$", i)
             .try_cast("double") for i in (1, 2)]
    return vehicles.select(parts[0].alias("longitude"), parts[1].alias("latitude")).where(
        F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))


def charging_site_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten charging sites, each where it serves most vehicles that no earlier site serves.

    A site lies where vehicles are registered and serves those up to 25 km away.
    """
    return coverage.best_sites(vehicle_places(clean_registrations(spark, base_dir)),
                               CHARGING_SITES, CHARGING_REACH_KM)


def range_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Electric range in 30 equal-width bins, with the overall mean range."""
    vehicles = clean_registrations(spark, base_dir).select("electric_range")
    hist = dist.histogram(vehicles, "electric_range", bins=30)
    mean = vehicles.agg(F.avg("electric_range")).first()[0]
    return hist.withColumn("mean_range", F.lit(mean).cast("double"))


def range_kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian KDE of electric range on 200 points from min to max."""
    long = clean_registrations(spark, base_dir).select(
        F.lit("range").alias("series"), F.col("electric_range").alias("value"))
    return dist.kernel_density(long, "series", "value", points=200, cut=0.0).drop("series")


def top_makes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent makes over raw rows, from mergeable heavy-hitter summaries."""
    raw = read_table(spark, base_dir, "registrations")
    return sketches.heavy_hitters(raw, "make", k=10).select("rank", "make", "estimate")


def distinct_vehicles_by_county_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct vehicles per county over raw rows (HLL sketches)."""
    raw = read_table(spark, base_dir, "registrations")
    return sketches.approx_distinct_by(raw, "county", "dol_vehicle_id").select(
        "county", F.col("distinct").alias("distinct_vehicles"))


def range_quantiles_by_make_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of electric range per make in bounded memory."""
    vehicles = clean_registrations(spark, base_dir).where(F.col("electric_range").isNotNull())
    return dist.grouped_approx_quantiles(vehicles, "make", "electric_range")


def _year_counts(vehicles: DataFrame, by: list[str]) -> DataFrame:
    return (vehicles.where(F.col("model_year") <= LAST_COMPLETE_YEAR)
            .groupBy(*by, "model_year").agg(F.count(F.lit(1)).alias("vehicles")))


def registration_growth_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponential fit of yearly vehicles up to the last complete model year."""
    counts = _year_counts(clean_registrations(spark, base_dir), [])
    return growth.fit_growth(counts, "model_year", "vehicles")


def registration_growth_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual yearly vehicles through 2023 and the fitted forecast for 2024 to 2029."""
    counts = _year_counts(clean_registrations(spark, base_dir), [])
    fits = growth.fit_growth(counts, "model_year", "vehicles")
    actual = counts.select("model_year", F.lit("actual").alias("kind"),
                           F.col("vehicles").cast("double").alias("value"))
    return actual.unionByName(growth.forecast_growth(fits, *FORECAST_YEARS))


def county_growth_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per leading county: actual yearly vehicles and the fitted 2024 to 2029 forecast."""
    vehicles = ranking.keep_top_groups(clean_registrations(spark, base_dir), "county", 3)
    counts = _year_counts(vehicles, ["county"])
    fits = growth.fit_growth(counts, "model_year", "vehicles", by=["county"])
    actual = counts.select("county", "model_year", F.lit("actual").alias("kind"),
                           F.col("vehicles").cast("double").alias("value"))
    return actual.unionByName(growth.forecast_growth(fits, *FORECAST_YEARS, by=["county"]))


def registration_type_growth_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponential growth fit of yearly vehicles per vehicle type (battery, plug-in hybrid).

    Same method as the overall fit, one series per type, fitted in parallel.
    """
    counts = _year_counts(clean_registrations(spark, base_dir), ["electric_vehicle_type"])
    fits = growth.fit_growth(counts, "model_year", "vehicles", by=["electric_vehicle_type"])
    return fits.withColumnRenamed("electric_vehicle_type", "ev_type")


BACKTEST_CUTOFFS = (2017, 2022)


def growth_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of past years, each fitted only on the years up to a cutoff.

    One row per cutoff and later year up to the last complete one, with the
    actual vehicles (0 for an absent year) and the error in percent of them.
    A cutoff with fewer than two years of data gives no rows.
    """
    counts = _year_counts(clean_registrations(spark, base_dir), [])
    known = counts.withColumn("cutoff", F.explode(F.sequence(
        *[F.lit(y).cast("bigint") for y in BACKTEST_CUTOFFS]))).where("model_year <= cutoff")
    fits = growth.fit_growth(known, "model_year", "vehicles", by=["cutoff"])
    forecasts = fits.select("cutoff", "a", "b", "first_year", F.explode(F.sequence(
        F.col("cutoff") + 1, F.lit(LAST_COMPLETE_YEAR).cast("bigint"))).alias("model_year"))
    value = F.col("a") * F.exp(F.col("b") * (F.col("model_year") - F.col("first_year")))
    actual = F.coalesce("vehicles", F.lit(0).cast("bigint"))
    return (forecasts.join(counts, "model_year", "left")
            .select("cutoff", "model_year", value.alias("forecast"), actual.alias("actual"))
            .withColumn("error_pct", F.try_divide(100 * (F.col("forecast") - F.col("actual")),
                                                  F.col("actual"))))


def make_market_share_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each make's share and rank per model year, and its change from the year before.

    A make without vehicles in the year before had a share of 0. The change is
    null where that year has no vehicles at all.
    """
    counts = ranking.counts_by(clean_registrations(spark, base_dir), ["model_year", "make"])
    years = counts.groupBy("model_year").agg(F.sum("vehicles").alias("total"))
    follows = years.select((F.col("model_year") + 1).alias("model_year"), F.lit(True).alias("follows"))
    by_make = Window.partitionBy("make").orderBy("model_year")
    before = F.when(F.lag("model_year").over(by_make) == F.col("model_year") - 1,
                    F.lag("share_pct").over(by_make)).otherwise(0.0)
    order = Window.partitionBy("model_year").orderBy(F.desc("vehicles"), "make")
    return (counts.join(years, "model_year").join(follows, "model_year", "left")
            .withColumn("share_pct", 100.0 * F.col("vehicles") / F.col("total"))
            .withColumn("share_change", F.when(F.col("follows"), F.col("share_pct") - before))
            .select("model_year", "make", "vehicles", "share_pct",
                    F.row_number().over(order).alias("rank"), "share_change"))


def utility_vehicle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles in the area of each electric utility.

    A vehicle may name several utilities, separated by ``||``; it counts once
    for each of them. ``shared_vehicles`` name another utility too.
    """
    names = F.transform(F.split("electric_utility", r"\|\|"), lambda x: F.trim(x))
    named = clean_registrations(spark, base_dir).select(
        "county", (F.col("electric_vehicle_type") == BATTERY).alias("battery"),
        F.array_distinct(F.filter(names, lambda x: x != "")).alias("utilities"))
    per_county = (named.select("county", "battery", (F.size("utilities") > 1).alias("shared"),
                               F.explode("utilities").alias("utility"))
                  .groupBy("utility", "county")
                  .agg(F.count(F.lit(1)).alias("vehicles"), F.count_if("battery").alias("battery"),
                       F.count_if("shared").alias("shared")))
    return per_county.groupBy("utility").agg(
        F.sum("vehicles").alias("vehicles"), F.sum("battery").alias("battery_vehicles"),
        F.sum("shared").alias("shared_vehicles"), F.count(F.lit(1)).alias("counties"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the queries return.

_REG_COLUMNS = ["dol_vehicle_id", "vin_prefix", "county", "city", "state", "postal_code",
                "model_year", "make", "model", "electric_vehicle_type", "cafv_eligibility",
                "electric_range", "base_msrp", "legislative_district", "vehicle_location",
                "electric_utility", "registered_at"]

LOAD_REGISTRATIONS_SQL = "SELECT DISTINCT * FROM registrations WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("electric_range", "base_msrp") else "")
    for c in _REG_COLUMNS)

REGISTRATION_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("electric_range", "base_msrp") else "")
    + ") AS nulls, count(*) AS rows FROM registrations" for c in _REG_COLUMNS)

_V = f"WITH v AS ({LOAD_REGISTRATIONS_SQL})\n"

REGISTRATIONS_BY_MODEL_YEAR_SQL = _V + """
SELECT model_year, count(*) AS vehicles FROM v GROUP BY model_year
"""

EV_TYPE_COUNTS_SQL = _V + """
SELECT electric_vehicle_type AS ev_type, count(*) AS vehicles,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM v GROUP BY electric_vehicle_type
"""

TOP_MAKES_SQL = _V + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, make) AS INT) AS rank, make,
       count(*) AS vehicles
FROM v GROUP BY make ORDER BY rank LIMIT 10
"""


def _drilldown_sql(parent: str, child: str) -> str:
    return _V + f"""
, top AS (SELECT {parent} FROM v GROUP BY {parent} ORDER BY count(*) DESC, {parent} LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {parent}, {child}) AS INT) AS rank,
       {parent}, {child}, count(*) AS vehicles
FROM v WHERE {parent} IN (SELECT {parent} FROM top) GROUP BY {parent}, {child}
ORDER BY rank LIMIT 10
"""


TOP_COUNTY_CITY_DRILLDOWN_SQL = _drilldown_sql("county", "city")
TOP_MAKE_MODEL_DRILLDOWN_SQL = _drilldown_sql("make", "model")

TOP_MAKE_MODEL_RANGE_SQL = _V + """
, top AS (SELECT make FROM v GROUP BY make ORDER BY count(*) DESC, make LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY avg(electric_range) DESC, make, model) AS INT) AS rank,
       make, model, avg(electric_range) AS mean_range, count(*) AS vehicles
FROM v WHERE make IN (SELECT make FROM top) GROUP BY make, model ORDER BY rank LIMIT 10
"""

TOP_COUNTY_VEHICLES_SQL = _V + """
, top AS (SELECT county FROM v GROUP BY county ORDER BY count(*) DESC, county LIMIT 3)
SELECT * FROM v WHERE county IN (SELECT county FROM top)
"""

RANGE_BY_MODEL_YEAR_SQL = _V + """
SELECT model_year, count(*) AS vehicles, avg(electric_range) AS mean_range
FROM v GROUP BY model_year
"""

RANGE_HISTOGRAM_SQL = _V + """
, s AS (SELECT CASE WHEN min(electric_range) = max(electric_range) THEN min(electric_range) - 0.5
                    ELSE min(electric_range) END AS lo,
               CASE WHEN min(electric_range) = max(electric_range) THEN max(electric_range) + 0.5
                    ELSE max(electric_range) END AS hi,
               avg(electric_range) AS mean_range FROM v),
e AS (SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 30) AS bin_lo, lo + b * ((hi - lo) / 30)
             AS bin_hi, mean_range FROM s, range(1, 31) r(b)),
raw AS (SELECT electric_range AS x, lo, (hi - lo) / 30 AS w,
               CAST(floor((electric_range - lo) / ((hi - lo) / 30)) AS BIGINT) + 1 AS rb
        FROM v, s),
f AS (SELECT least(greatest(CASE WHEN x < lo + (rb - 1) * w THEN rb - 1
             WHEN x >= lo + rb * w THEN rb + 1 ELSE rb END, 1), 30) AS bin FROM raw)
SELECT CAST(e.bin AS INT) AS bin, e.bin_lo, e.bin_hi, count(f.bin) AS count, e.mean_range
FROM e LEFT JOIN f USING (bin) GROUP BY ALL
"""

RANGE_KERNEL_DENSITY_SQL = _V + """
, s AS (SELECT count(*) AS n, stddev_samp(electric_range) AS sd, min(electric_range) AS mn,
               max(electric_range) AS mx FROM v
        HAVING count(*) >= 2 AND stddev_samp(electric_range) > 0),
g AS (SELECT n, sd * pow(n, -0.2) AS h, k AS point, mn + (k - 1) * ((mx - mn) / 199) AS x
      FROM s, range(1, 201) r(k))
SELECT CAST(g.point AS INT) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - v.electric_range) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h)
         AS density
FROM g, v GROUP BY g.point, g.x, g.n, g.h
"""

REGISTRATION_GROWTH_FORECAST_ACTUALS_SQL = _V + """
SELECT model_year, 'actual' AS kind, CAST(count(*) AS DOUBLE) AS value
FROM v WHERE model_year <= 2023 GROUP BY model_year
"""

MAKE_MARKET_SHARE_TREND_SQL = _V + """
, c AS (SELECT model_year, make, count(*) AS vehicles FROM v GROUP BY ALL),
s AS (SELECT *, 100.0 * vehicles / sum(vehicles) OVER (PARTITION BY model_year) AS share_pct,
             CAST(row_number() OVER (PARTITION BY model_year ORDER BY vehicles DESC, make) AS INT)
               AS rank FROM c)
SELECT s.*, CASE WHEN s.model_year - 1 IN (SELECT model_year FROM c)
                 THEN s.share_pct - coalesce(p.share_pct, 0) END AS share_change
FROM s LEFT JOIN s p ON p.make = s.make AND p.model_year = s.model_year - 1
"""

UTILITY_VEHICLE_COUNTS_SQL = _V + f"""
, n AS (SELECT dol_vehicle_id, county, electric_vehicle_type AS ev_type,
               trim(unnest(string_split(electric_utility, '||')), ' ') AS utility FROM v),
d AS (SELECT DISTINCT * FROM n WHERE utility != ''),
m AS (SELECT *, count(*) OVER (PARTITION BY dol_vehicle_id) AS names FROM d)
SELECT utility, count(*) AS vehicles, count(*) FILTER (WHERE ev_type = '{BATTERY}')
         AS battery_vehicles, count(*) FILTER (WHERE names > 1) AS shared_vehicles,
       count(DISTINCT county) AS counties
FROM m GROUP BY utility
"""

DAILY_REGISTRATIONS_SQL = _V + """
SELECT CAST(registered_at AS DATE) AS day, electric_vehicle_type AS ev_type, count(*) AS vehicles
FROM v GROUP BY ALL
"""

ELECTRIC_RANGE_COMPLETION_SQL = _V + """
, known AS (SELECT make, model, electric_vehicle_type, model_year AS from_year, avg(electric_range) AS mean
          FROM v WHERE electric_range > 0 GROUP BY ALL)
SELECT dol_vehicle_id, any_value(v.model_year) AS model_year,
       CASE WHEN any_value(electric_range) > 0 THEN any_value(electric_range)
            ELSE arg_min(mean, (abs(from_year - v.model_year), from_year)) END AS electric_range,
       CASE WHEN any_value(electric_range) <= 0
            THEN arg_min(from_year, (abs(from_year - v.model_year), from_year)) END AS filled_from
FROM v LEFT JOIN known USING (make, model, electric_vehicle_type)
GROUP BY dol_vehicle_id
"""
