"""Regional indicators: purchase incentives, fuel prices and air quality per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import distributions as dist
from marketlens.operators import encoding, ranking
from marketlens.sources import read_table

INCENTIVE_INDICATORS = ["subsidy", "road_tax", "petrol", "diesel"]
AIR_INDICATORS = ["aqi_us", "pm2_5", "pm10", "temp", "humid"]


def _long(df: DataFrame, ids: list[str], cols: list[str], name: str, value: str) -> DataFrame:
    return df.unpivot(ids, cols, name, value)


def state_indicator_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every state on each incentive and fuel-price indicator (1 = highest)."""
    states = read_table(spark, base_dir, "state_incentives")
    long = _long(states, ["state"], INCENTIVE_INDICATORS, "indicator", "value")
    return ranking.rank_within(long, "indicator", [("value", True), ("state", False)]).select(
        "indicator", "state", "value", "rank")


def state_subsidy_head_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five states with the highest and five with the lowest subsidy."""
    states = read_table(spark, base_dir, "state_incentives")
    return ranking.head_tail(states, [("subsidy", True), ("state", False)], 5).select(
        "end", "position", "state", "capital", "subsidy")


def state_profile_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's incentive and fuel-price values in long form."""
    states = read_table(spark, base_dir, "state_incentives")
    return _long(states, ["state"], INCENTIVE_INDICATORS, "metric", "value")


def fuel_price_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of petrol and diesel prices across states."""
    states = read_table(spark, base_dir, "state_incentives")
    return dist.box_stats(states, ["petrol", "diesel"], name="fuel")


def air_quality_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """States and mean air-quality and weather indicators per status."""
    air = read_table(spark, base_dir, "air_quality")
    return air.groupBy("status").agg(F.count(F.lit(1)).alias("states"),
                                     *[F.avg(c).alias(c) for c in AIR_INDICATORS])


def air_quality_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """States per air-quality status and their percentage."""
    air = read_table(spark, base_dir, "air_quality")
    counts = air.groupBy("status").agg(F.count(F.lit(1)).alias("states"))
    total = F.sum("states").over(Window.partitionBy())
    return counts.withColumn("pct", F.lit(100.0) * F.col("states") / total)


def air_quality_scaled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each air-quality indicator on a 0 to 100 scale across states, in long form."""
    air = read_table(spark, base_dir, "air_quality")
    scaled = encoding.minmax_scale(air, AIR_INDICATORS)
    structs = [F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value"),
                        F.col(f"{c}_scaled").alias("scaled")) for c in AIR_INDICATORS]
    return scaled.select("state", F.inline(F.array(*structs)))


def state_indicator_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incentives, fuel prices and air quality per state, with 0-100 scores.

    State names match after trimming blanks and ignoring case.
    """
    states = read_table(spark, base_dir, "state_incentives")
    air = read_table(spark, base_dir, "air_quality").select(
        F.lower(F.trim("state")).alias("_key"), "aqi_us", "pm2_5", "status")
    joined = states.withColumn("_key", F.lower(F.trim("state"))).join(air, "_key", "left")
    table = joined.select("state", "subsidy", "road_tax", "petrol", "diesel",
                          "aqi_us", "pm2_5", "status")
    return encoding.minmax_scale(table, ["subsidy", "petrol", "aqi_us"])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the queries return.

STATE_INDICATOR_RANKS_SQL = """
WITH long AS (UNPIVOT (SELECT state, subsidy, road_tax, petrol, diesel FROM state_incentives)
              ON subsidy, road_tax, petrol, diesel INTO NAME indicator VALUE value)
SELECT indicator, state, value,
       CAST(row_number() OVER (PARTITION BY indicator ORDER BY value DESC NULLS LAST, state)
            AS INT) AS rank
FROM long
"""

STATE_SUBSIDY_HEAD_TAIL_SQL = """
SELECT 'head' AS "end",
       CAST(row_number() OVER (ORDER BY subsidy DESC NULLS LAST, state) AS INT) AS position,
       state, capital, subsidy
FROM state_incentives QUALIFY position <= 5
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY subsidy ASC NULLS FIRST, state DESC) AS INT),
       state, capital, subsidy
FROM state_incentives QUALIFY row_number() OVER (ORDER BY subsidy ASC NULLS FIRST, state DESC) <= 5
"""

STATE_PROFILE_LONG_SQL = """
UNPIVOT (SELECT state, subsidy, road_tax, petrol, diesel FROM state_incentives)
ON subsidy, road_tax, petrol, diesel INTO NAME metric VALUE value
"""

FUEL_PRICE_BOX_STATS_SQL = """
WITH vals AS (SELECT 'petrol' AS fuel, petrol AS value FROM state_incentives
              UNION ALL SELECT 'diesel', diesel FROM state_incentives),
q AS (SELECT fuel, count(value) AS n, quantile_cont(value, [0.25, 0.5, 0.75]) AS qs
      FROM vals WHERE value IS NOT NULL GROUP BY fuel),
f AS (SELECT fuel, n, qs[1] AS q1, qs[2] AS median, qs[3] AS q3,
             qs[1] - 1.5 * (qs[3] - qs[1]) AS lo, qs[3] + 1.5 * (qs[3] - qs[1]) AS hi FROM q)
SELECT f.fuel, f.n, f.q1, f.median, f.q3,
       min(value) FILTER (WHERE value >= lo) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM vals JOIN f USING (fuel) WHERE value IS NOT NULL GROUP BY ALL
"""

AIR_QUALITY_BY_STATUS_SQL = """
SELECT status, count(*) AS states, avg(aqi_us) AS aqi_us, avg(pm2_5) AS pm2_5,
       avg(pm10) AS pm10, avg(temp) AS temp, avg(humid) AS humid
FROM air_quality GROUP BY status
"""

AIR_QUALITY_STATUS_COUNTS_SQL = """
SELECT status, count(*) AS states, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM air_quality GROUP BY status
"""

AIR_QUALITY_SCALED_SQL = """
WITH long AS (UNPIVOT (SELECT state, aqi_us, pm2_5, pm10, temp, humid FROM air_quality)
              ON aqi_us, pm2_5, pm10, temp, humid INTO NAME indicator VALUE value)
SELECT state, indicator, value,
       CASE WHEN max(value) OVER w = min(value) OVER w THEN NULL
            ELSE 100.0 * (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w)
       END AS scaled
FROM long WINDOW w AS (PARTITION BY indicator)
"""

STATE_INDICATOR_SCORECARD_SQL = """
WITH j AS (
  SELECT s.state, s.subsidy, s.road_tax, s.petrol, s.diesel, a.aqi_us, a.pm2_5, a.status
  FROM state_incentives s LEFT JOIN air_quality a ON lower(trim(s.state)) = lower(trim(a.state)))
SELECT *,
  CASE WHEN max(subsidy) OVER () = min(subsidy) OVER () THEN NULL ELSE
    100.0 * (subsidy - min(subsidy) OVER ()) / (max(subsidy) OVER () - min(subsidy) OVER ()) END
    AS subsidy_scaled,
  CASE WHEN max(petrol) OVER () = min(petrol) OVER () THEN NULL ELSE
    100.0 * (petrol - min(petrol) OVER ()) / (max(petrol) OVER () - min(petrol) OVER ()) END
    AS petrol_scaled,
  CASE WHEN max(aqi_us) OVER () = min(aqi_us) OVER () THEN NULL ELSE
    100.0 * (aqi_us - min(aqi_us) OVER ()) / (max(aqi_us) OVER () - min(aqi_us) OVER ()) END
    AS aqi_us_scaled
FROM j
"""
