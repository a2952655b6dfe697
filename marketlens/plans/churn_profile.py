"""Exploration of the customer snapshot: who churns, and what the columns look like.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import binary_flag, col, log10p1, tenure_years
from marketlens.operators import distributions as dist
from marketlens.operators import profile
from marketlens.sources import load_accounts, read_table
from marketlens.sources.tables import ACCOUNTS_SCHEMA

# Consumption and forecast columns that are right-skewed in the snapshot.
SKEWED_COLUMNS = [
    "cons_12m", "cons_gas_12m", "cons_last_month", "forecast_cons_12m",
    "forecast_cons_year", "forecast_discount_energy", "forecast_meter_rent_12m",
    "forecast_price_energy_off_peak", "forecast_price_energy_peak",
    "forecast_price_pow_off_peak",
]

# Columns whose churned/retained distributions are compared on shared bins.
CLASS_HISTOGRAM_COLUMNS = [
    "cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons", "forecast_cons_12m",
    "forecast_cons_year", "forecast_discount_energy", "forecast_meter_rent_12m",
    "forecast_price_energy_off_peak", "forecast_price_energy_peak",
    "forecast_price_pow_off_peak", "pow_max",
]

# Consumption and margin columns summarised as box plots.
BOX_COLUMNS = [
    "cons_12m", "cons_gas_12m", "cons_last_month", "imp_cons",
    "margin_gross_pow_ele", "margin_net_pow_ele", "net_margin",
]

MARGIN_COLUMNS = ["margin_gross_pow_ele", "margin_net_pow_ele", "net_margin"]

# The seven columns that get log10(x + 1) before modelling.
LOG_COLUMNS = [
    "cons_12m", "cons_gas_12m", "cons_last_month", "forecast_cons_12m",
    "forecast_cons_year", "forecast_meter_rent_12m", "imp_cons",
]


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "accounts")


def churn_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and percentage of all customers per churn value."""
    return profile.class_share(accounts(spark, base_dir), "churn").select(
        "churn", "customers", "pct")


def churn_share_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retained and churned counts and percentages per sales channel."""
    return profile.class_share_by(accounts(spark, base_dir), "channel_sales").select(
        "channel_sales", "customers", "churned", "retained", "churn_pct", "retained_pct")


def churn_share_by_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retained and churned percentages per gas flag, product count, years and campaign."""
    dims = ["has_gas", "nb_prod_act", "num_years_antig", "origin_up"]
    return profile.class_share_by_many(accounts(spark, base_dir), dims).select(
        "dimension", "value", "customers", "churned", "retained", "churn_pct", "retained_pct")


def churn_rate_by_gas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean churn with and without a gas contract; unknown flags form a null group."""
    return profile.target_rate(accounts(spark, base_dir), binary_flag(F.col("has_gas")),
                               dim_name="has_gas")


def churn_rate_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean churn per whole year of tenure, ranked from the highest rate."""
    valid = load_accounts(spark, base_dir).valid.where(
        F.col("date_activ").isNotNull() & F.col("date_end").isNotNull())
    rates = profile.target_rate(valid, tenure_years(F.col("date_activ"), F.col("date_end")),
                                dim_name="tenure")
    # One row per tenure year: a few dozen rows, so a global window is cheap.
    w = Window.orderBy(F.col("churn_rate").desc(), F.col("tenure").asc())
    return rates.withColumn("rank", F.row_number().over(w).cast("int"))


def channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and rank of each sales channel and origin campaign."""
    return profile.frequency_ranks(accounts(spark, base_dir), ["channel_sales", "origin_up"])


def account_table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, position, type and non-null count of each customer column."""
    return profile.table_info(accounts(spark, base_dir))


def account_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per customer column (NaN counts as missing)."""
    return profile.null_counts(accounts(spark, base_dir))


def consumption_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary statistics of the ten skewed columns."""
    return profile.describe(accounts(spark, base_dir), SKEWED_COLUMNS)


def consumption_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of the skewed columns in bounded memory (rank error under 0.01%)."""
    return dist.approx_quantiles(accounts(spark, base_dir), SKEWED_COLUMNS)


def skewed_log_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of seven skewed columns before and after log10(x + 1)."""
    df = accounts(spark, base_dir)
    logged = df.select(*[col(c) for c in LOG_COLUMNS],
                       *[log10p1(col(c)).alias(f"{c}__log") for c in LOG_COLUMNS])
    stats = profile.describe(logged, LOG_COLUMNS + [f"{c}__log" for c in LOG_COLUMNS],
                             quantiles=(0.5,))
    stage = F.when(F.col("column").endswith("__log"), "after").otherwise("before")
    return stats.select(
        F.regexp_replace("column", "__log$", "").alias("column"), stage.alias("stage"),
        "count", "mean", "std", "min", "q50", "max")


def consumption_class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned and retained counts on 50 shared equal-width bins per column."""
    df = accounts(spark, base_dir).where(F.col("churn").isin(0, 1))
    return dist.class_histogram(df, CLASS_HISTOGRAM_COLUMNS, "churn", [0, 1], bins=50)


def _gas_aware(df: DataFrame, name: str):
    """cons_gas_12m only counts for customers with gas."""
    return F.when(F.col("has_gas") == "t", col(name)) if name == "cons_gas_12m" else col(name)


def consumption_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of consumption and margins."""
    df = accounts(spark, base_dir)
    values = df.select(*[_gas_aware(df, c).alias(c) for c in BOX_COLUMNS])
    return dist.box_stats(values, BOX_COLUMNS)


def margin_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose margins lie beyond the box-plot whiskers, per column."""
    df = accounts(spark, base_dir)
    return dist.box_outliers(df, "id", MARGIN_COLUMNS)


def log_consumption_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long (series, value) table of log10(x + 1) consumption, nulls left out."""
    df = accounts(spark, base_dir)
    long = df.select(F.inline(F.array(
        F.struct(F.lit("cons_12m").alias("series"), log10p1(F.col("cons_12m")).alias("value")),
        F.struct(F.lit("cons_gas_12m").alias("series"),
                 log10p1(F.when(F.col("has_gas") == "t", F.col("cons_gas_12m"))).alias("value")),
        F.struct(F.lit("cons_last_month").alias("series"),
                 log10p1(F.col("cons_last_month")).alias("value")),
    )))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def consumption_density_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit-area histograms of log consumption with Freedman-Diaconis bins."""
    return dist.density_histogram(log_consumption_series(spark, base_dir), "series", "value")


def consumption_kernel_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian KDE of log consumption on 200 points, three bandwidths past the data."""
    return dist.kernel_density(log_consumption_series(spark, base_dir), "series", "value",
                               points=200, cut=3.0)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the queries above return; the tests compare them.

def _nan_null(c: str) -> str:
    return f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END'


CHURN_SHARE_SQL = """
SELECT churn, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM accounts GROUP BY churn
"""

CHURN_SHARE_BY_CHANNEL_SQL = """
SELECT channel_sales, count(*) AS customers,
       count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 0) AS retained,
       100.0 * count(*) FILTER (WHERE churn = 1) / count(*) AS churn_pct,
       100.0 * count(*) FILTER (WHERE churn = 0) / count(*) AS retained_pct
FROM accounts WHERE channel_sales IS NOT NULL GROUP BY channel_sales
"""

CHURN_SHARE_BY_DIMENSION_SQL = """
WITH long AS (
  SELECT 'has_gas' AS dimension, has_gas AS value, churn FROM accounts
  UNION ALL SELECT 'nb_prod_act', CAST(nb_prod_act AS VARCHAR), churn FROM accounts
  UNION ALL SELECT 'num_years_antig', CAST(num_years_antig AS VARCHAR), churn FROM accounts
  UNION ALL SELECT 'origin_up', origin_up, churn FROM accounts)
SELECT dimension, value, count(*) AS customers,
       count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 0) AS retained,
       100.0 * count(*) FILTER (WHERE churn = 1) / count(*) AS churn_pct,
       100.0 * count(*) FILTER (WHERE churn = 0) / count(*) AS retained_pct
FROM long WHERE value IS NOT NULL GROUP BY dimension, value
"""

CHURN_RATE_BY_GAS_SQL = """
SELECT CASE has_gas WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS has_gas,
       count(*) AS customers, avg(churn) AS churn_rate
FROM accounts GROUP BY 1
"""

CHANNEL_COUNTS_SQL = """
WITH long AS (
  SELECT 'channel_sales' AS "column", channel_sales AS value FROM accounts
  UNION ALL SELECT 'origin_up', origin_up FROM accounts),
counts AS (SELECT "column", value, count(*) AS customers FROM long
           WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, customers,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY customers DESC, value) AS INT) AS rank
FROM counts
"""

_ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS_SCHEMA.fields]
_ACCOUNT_TYPES = {f.name: f.dataType.simpleString() for f in ACCOUNTS_SCHEMA.fields}


def _present(c: str) -> str:
    return _nan_null(c) if _ACCOUNT_TYPES[c] == "double" else f'"{c}"'


ACCOUNT_TABLE_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST({i + 1} AS INT) AS position, "
    f"'{_ACCOUNT_TYPES[c]}' AS data_type, count({_present(c)}) AS non_null, "
    f"count(*) AS row_count FROM accounts"
    for i, c in enumerate(_ACCOUNT_COLUMNS))

ACCOUNT_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({_present(c)}) AS nulls FROM accounts"
    for c in _ACCOUNT_COLUMNS)


def _describe_sql(cols, table: str, quantiles=(0.25, 0.5, 0.75), extra: str = "") -> str:
    qs = ", ".join(str(q) for q in quantiles)
    parts = []
    for c in cols:
        v = _nan_null(c)
        qcols = ", ".join(f"q[{i + 1}] AS q{round(q * 100)}" for i, q in enumerate(quantiles))
        parts.append(
            f"SELECT '{c}' AS \"column\", n AS count, mean, std, mn AS min, {qcols}, mx AS max"
            f"{extra and ', ' + extra} FROM (SELECT count({v}) AS n, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS mn, quantile_cont({v}, [{qs}]) AS q, "
            f"max({v}) AS mx, count(*) FILTER (WHERE {v} = 0) AS zeros FROM {table})")
    return "\nUNION ALL\n".join(parts)


CONSUMPTION_DESCRIBE_SQL = _describe_sql(SKEWED_COLUMNS, "accounts")

SKEWED_LOG_TRANSFORM_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{stage}' AS stage, count(v) AS count, avg(v) AS mean, "
    f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.5) AS q50, max(v) AS max "
    f"FROM (SELECT {expr} AS v FROM accounts)"
    for c in LOG_COLUMNS
    for stage, expr in (("before", _nan_null(c)),
                        ("after", f'CASE WHEN "{c}" + 1 > 0 THEN log10("{c}" + 1) END')))

CONSUMPTION_CLASS_HISTOGRAM_SQL = """
WITH long AS (
  {long}),
vals AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
span AS (SELECT "column",
                CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
         FROM vals GROUP BY "column"),
edges AS (SELECT "column", b AS bin, lo + (b - 1) * ((hi - lo) / 50) AS bin_lo,
                 lo + b * ((hi - lo) / 50) AS bin_hi, c AS churn
          FROM span, range(1, 51) r(b), (VALUES (0), (1)) l(c)),
binned AS (SELECT v."column", v.churn,
                  least(greatest(CAST(floor((value - lo) / ((hi - lo) / 50)) AS BIGINT) + 1, 1), 50)
                  AS raw_bin, value, lo, (hi - lo) / 50 AS w
           FROM vals v JOIN span s USING ("column")),
fixed AS (SELECT "column", churn,
                 least(greatest(CASE WHEN value < lo + (raw_bin - 1) * w THEN raw_bin - 1
                      WHEN value >= lo + raw_bin * w THEN raw_bin + 1 ELSE raw_bin END, 1), 50)
                 AS bin FROM binned)
SELECT e."column", CAST(e.bin AS INT) AS bin, e.bin_lo, e.bin_hi, CAST(e.churn AS BIGINT) AS churn,
       count(f.bin) AS count
FROM edges e LEFT JOIN fixed f ON f."column" = e."column" AND f.bin = e.bin AND f.churn = e.churn
GROUP BY ALL
""".format(long="\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", \"{c}\" AS value, churn FROM accounts WHERE churn IN (0, 1)"
    for c in CLASS_HISTOGRAM_COLUMNS))

_BOX_LONG = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", id, "
    + ("CASE WHEN has_gas = 't' THEN cons_gas_12m END" if c == "cons_gas_12m" else f'"{c}"')
    + " AS value FROM accounts"
    for c in BOX_COLUMNS)


def _box_sql(long: str, group: str = "column") -> str:
    return f"""
WITH long AS ({long}),
vals AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT "{group}", count(*) AS n, quantile_cont(value, [0.25, 0.5, 0.75]) AS qs
      FROM vals GROUP BY "{group}"),
f AS (SELECT "{group}", n, qs[1] AS q1, qs[2] AS median, qs[3] AS q3,
             qs[1] - 1.5 * (qs[3] - qs[1]) AS lo, qs[3] + 1.5 * (qs[3] - qs[1]) AS hi FROM q)
SELECT f."{group}", f.n, f.q1, f.median, f.q3,
       min(value) FILTER (WHERE value >= lo) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM vals v JOIN f USING ("{group}") GROUP BY ALL
"""


CONSUMPTION_BOX_STATS_SQL = _box_sql(_BOX_LONG)

MARGIN_OUTLIERS_SQL = """
WITH long AS ({long}),
vals AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT "column", quantile_cont(value, [0.25, 0.75]) AS qs FROM vals GROUP BY "column"),
f AS (SELECT "column", qs[1] - 1.5 * (qs[2] - qs[1]) AS lo, qs[2] + 1.5 * (qs[2] - qs[1]) AS hi
      FROM q)
SELECT id, "column", value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side
FROM vals JOIN f USING ("column") WHERE value < lo OR value > hi
""".format(long="\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", id, \"{c}\" AS value FROM accounts" for c in MARGIN_COLUMNS))

_LOG_SERIES = """
  SELECT 'cons_12m' AS series, CASE WHEN cons_12m + 1 > 0 THEN log10(cons_12m + 1) END AS value
  FROM accounts
  UNION ALL SELECT 'cons_gas_12m', CASE WHEN has_gas = 't' AND cons_gas_12m + 1 > 0
                                   THEN log10(cons_gas_12m + 1) END FROM accounts
  UNION ALL SELECT 'cons_last_month', CASE WHEN cons_last_month + 1 > 0
                                      THEN log10(cons_last_month + 1) END FROM accounts
"""

CONSUMPTION_DENSITY_HISTOGRAM_SQL = f"""
WITH vals AS (SELECT * FROM ({_LOG_SERIES}) WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT series, count(*) AS n, min(value) AS mn, max(value) AS mx,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
      FROM vals GROUP BY series),
b AS (SELECT series, n,
             CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi,
             greatest(1, least(50, CASE WHEN iqr > 0
                 THEN CAST(ceil((mx - mn) / (2 * iqr / pow(n, 1.0 / 3))) AS BIGINT)
                 ELSE CAST(floor(sqrt(n)) AS BIGINT) END)) AS bins
      FROM s),
edges AS (SELECT series, n, k AS bin, lo + (k - 1) * ((hi - lo) / bins) AS bin_lo,
                 lo + k * ((hi - lo) / bins) AS bin_hi FROM b, range(1, 51) r(k) WHERE k <= bins),
binned AS (SELECT v.series, b.bins, value, lo, (hi - lo) / bins AS w,
                  least(greatest(CAST(floor((value - lo) / ((hi - lo) / bins)) AS BIGINT) + 1, 1),
                        bins) AS raw_bin
           FROM vals v JOIN b USING (series)),
fixed AS (SELECT series, least(greatest(CASE WHEN value < lo + (raw_bin - 1) * w THEN raw_bin - 1
                 WHEN value >= lo + raw_bin * w THEN raw_bin + 1 ELSE raw_bin END, 1), bins) AS bin
          FROM binned),
counts AS (SELECT e.series, e.n, e.bin, e.bin_lo, e.bin_hi, count(f.bin) AS count
           FROM edges e LEFT JOIN fixed f ON f.series = e.series AND f.bin = e.bin GROUP BY ALL)
SELECT series, CAST(bin AS INT) AS bin, bin_lo, bin_hi, count,
       count / (n * (bin_hi - bin_lo)) AS density FROM counts
"""

CONSUMPTION_KERNEL_DENSITY_SQL = f"""
WITH vals AS (SELECT * FROM ({_LOG_SERIES}) WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT series, count(*) AS n, stddev_samp(value) AS sd, min(value) AS mn, max(value) AS mx
      FROM vals GROUP BY series HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (SELECT series, n, sd * pow(n, -0.2) AS h, k AS point,
             (mn - 3 * sd * pow(n, -0.2))
             + (k - 1) * (((mx + 3 * sd * pow(n, -0.2)) - (mn - 3 * sd * pow(n, -0.2))) / 199) AS x
      FROM s, range(1, 201) r(k))
SELECT g.series, CAST(g.point AS INT) AS point, g.x,
       sum(exp(-0.5 * pow((g.x - v.value) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g JOIN vals v USING (series) GROUP BY g.series, g.point, g.x, g.n, g.h
"""

def _valid_date_sql(c: str) -> str:
    return (f"({c} IS NULL OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
            f"strftime(try_strptime({c}, '%Y-%m-%d'), '%Y-%m-%d') = {c}))")


CHURN_RATE_BY_TENURE_SQL = f"""
WITH a AS (
  SELECT CAST(try_strptime(date_activ, '%Y-%m-%d') AS DATE) AS date_activ,
         CAST(try_strptime(date_end, '%Y-%m-%d') AS DATE) AS date_end, churn
  FROM accounts
  WHERE {" AND ".join(_valid_date_sql(c) for c in
                      ("date_activ", "date_end", "date_modif_prod", "date_renewal"))}),
t AS (SELECT CAST(trunc(datediff('day', date_activ, date_end) / 365.2425) AS INT) AS tenure, churn
      FROM a WHERE date_activ IS NOT NULL AND date_end IS NOT NULL)
SELECT tenure, count(*) AS customers, avg(churn) AS churn_rate,
       CAST(row_number() OVER (ORDER BY avg(churn) DESC, tenure) AS INT) AS rank
FROM t GROUP BY tenure
"""
