"""Typed customer and price tables, and the model-ready churn feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import binary_flag, col, log10p1, months_from, tenure_years
from marketlens.operators import encoding, profile
from marketlens.operators.prices import (
    DELTA_COLUMNS,
    MAX_DIFF_COLUMNS,
    MEAN_DIFF_COLUMNS,
    PRICE_COLUMNS,
    customer_price_features,
    month_sums,
)
from marketlens.plans.churn_profile import LOG_COLUMNS
from marketlens.sources import load_accounts as _load_accounts
from marketlens.sources import load_price_history as _load_price_history
from marketlens.sources import read_table

REFERENCE_DATE = "2016-01-01"
SAME_PRICE = 1e-9  # smaller changes are rounding


def clean_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose four date texts are null or strict ``yyyy-MM-dd``, dates parsed."""
    return _load_accounts(spark, base_dir).valid


def load_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean customers and their quarantine; returns the clean table."""
    return _load_accounts(spark, base_dir).written("accounts")


def clean_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows with a well-formed month, parsed to a date; repeats kept."""
    return _load_price_history(spark, base_dir).valid


def load_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean prices and their quarantine; returns the clean table."""
    return _load_price_history(spark, base_dir).written("price_history")


def tenure_columns(df: DataFrame) -> dict:
    ref = F.to_date(F.lit(REFERENCE_DATE))
    return {
        "tenure": tenure_years(F.col("date_activ"), F.col("date_end")),
        "months_activ": months_from(ref, F.col("date_activ")),
        "months_to_end": months_from(ref, F.col("date_end"), until=True),
        "months_modif_prod": months_from(ref, F.col("date_modif_prod")),
        "months_renewal": months_from(ref, F.col("date_renewal")),
    }


def account_tenure_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenure in whole years and whole months since or until each contract date."""
    valid = clean_accounts(spark, base_dir)
    cols = tenure_columns(valid)
    return valid.select("id", *[e.alias(n) for n, e in cols.items()])


def offpeak_dec_jan_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last minus first monthly off-peak energy and power price per customer."""
    return customer_price_features(clean_prices(spark, base_dir)).select(
        "id", *DELTA_COLUMNS)


def price_mean_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences of yearly mean prices between tariff bands, per customer."""
    return customer_price_features(clean_prices(spark, base_dir)).select(
        "id", *MEAN_DIFF_COLUMNS)


def price_max_monthly_spreads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest signed monthly difference between tariff bands, per customer."""
    return customer_price_features(clean_prices(spark, base_dir)).select(
        "id", *MAX_DIFF_COLUMNS)


def price_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics and zero counts of the six prices over every raw row."""
    raw = read_table(spark, base_dir, "price_history")
    return profile.describe(raw, PRICE_COLUMNS,
                            extra={"zeros": lambda v: F.count_if(v == 0)})


def monthly_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct customers and mean of each price per month."""
    valid = clean_prices(spark, base_dir)
    per_customer = month_sums(valid)
    # Distinct customers per month come from the (id, month) aggregate, which
    # is already one row per pair, so no separate distinct aggregation runs.
    aggs = [F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("customers")]
    aggs += [F.try_divide(F.sum(f"s_{p}"), F.sum(f"c_{p}")).alias(p) for p in PRICE_COLUMNS]
    return per_customer.groupBy("price_date").agg(*aggs)


def churn_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready churn table: one row per customer with price history.

    Starts from the valid customers and inner-joins the fourteen price
    features on id (customers without price history drop out). Adds tenure
    and month counts, recodes ``has_gas`` to 1/0, replaces the sales channel
    and origin campaign by indicators without their three rarest levels,
    takes log10(x + 1) of seven skewed columns and drops the dates,
    ``num_years_antig`` and ``forecast_cons_year``.
    """
    accounts = clean_accounts(spark, base_dir)
    prices = customer_price_features(clean_prices(spark, base_dir))
    channel_levels = encoding.frequent_levels(accounts, "channel_sales")
    origin_levels = encoding.frequent_levels(accounts, "origin_up")
    base = accounts.withColumns(tenure_columns(accounts)).withColumns({
        "has_gas": binary_flag(F.col("has_gas")),
        **{c: log10p1(col(c)) for c in LOG_COLUMNS},
    })
    base = encoding.one_hot(base, "channel_sales", "channel", channel_levels)
    base = encoding.one_hot(base, "origin_up", "origin_up", origin_levels)
    base = base.drop("date_activ", "date_end", "date_modif_prod", "date_renewal",
                     "num_years_antig", "forecast_cons_year")
    # Both sides hold one row per customer; the planner picks the join and
    # adaptive execution re-plans it from the real sizes.
    return base.join(prices, "id", "inner")


def churn_feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric feature columns, pairwise complete."""
    features = churn_feature_table(spark, base_dir)
    return profile.correlation_matrix(features, exclude=["id"])


def churn_price_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each price feature for churned and for retained customers.

    The comparison behind the question whether churners face different
    prices or price changes: one row per feature and churn value, with the
    customers that have the feature and its mean.
    """
    features = customer_price_features(clean_prices(spark, base_dir))
    labelled = features.join(clean_accounts(spark, base_dir).select("id", "churn"), "id")
    names = DELTA_COLUMNS + MEAN_DIFF_COLUMNS + MAX_DIFF_COLUMNS
    long = labelled.select("churn", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in names])))
    return long.groupBy("feature", "churn").agg(
        F.count("value").alias("customers"), F.avg("value").alias("mean"))


def customer_price_rises(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sharpest rise of each price from one priced month to the next, per customer.

    Months whose mean price is missing or 0 carry no price and are skipped.
    ``rise`` is 0, without a month, when no price rose; of equal rises the
    earliest month counts. Customers need two priced months.
    """
    months = month_sums(clean_prices(spark, base_dir)).select("id", "price_date", F.inline(F.array(*[
        F.struct(F.lit(p).alias("price"), F.try_divide(F.col(f"s_{p}"), F.col(f"c_{p}")).alias("mean"))
        for p in PRICE_COLUMNS])))
    whole = Window.partitionBy("id", "price")
    change = F.col("mean") - F.lag("mean").over(whole.orderBy("price_date"))
    sharpest = (months.where("mean != 0").withColumn("change", change).where("change is not null")
                .withColumn("most", F.max("change").over(whole))
                .groupBy("id", "price").agg(
                    F.max("most").alias("most"),
                    F.min(F.when(F.col("change") >= F.col("most") - SAME_PRICE, F.col("price_date")))
                    .alias("month")))
    rose = F.col("most") > SAME_PRICE
    churn = read_table(spark, base_dir, "accounts").select("id", "churn")
    return sharpest.join(churn, "id").select(
        "id", "price", F.when(rose, F.col("most")).otherwise(0.0).alias("rise"),
        F.when(rose, F.col("month")).alias("month"), "churn")


def churn_rate_by_price_rise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of customers with and without a rise, per price."""
    return (customer_price_rises(spark, base_dir)
            .groupBy("price", (F.col("rise") > 0).alias("rose"))
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("churn").alias("churn_rate")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the queries return.

def _iso_ok(c: str) -> str:
    return (f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
            f"strftime(try_strptime({c}, '%Y-%m-%d'), '%Y-%m-%d') = {c})")


def _iso_date(c: str) -> str:
    return f"CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)"


_DATES = ["date_activ", "date_end", "date_modif_prod", "date_renewal"]

LOAD_ACCOUNTS_SQL = "SELECT " + ", ".join(
    f"{_iso_date(c)} AS {c}" if c in _DATES else f'"{c}"'
    for c in ["id", "channel_sales", "cons_12m", "cons_gas_12m", "cons_last_month", *_DATES,
              "forecast_cons_12m", "forecast_cons_year", "forecast_discount_energy",
              "forecast_meter_rent_12m", "forecast_price_energy_off_peak",
              "forecast_price_energy_peak", "forecast_price_pow_off_peak", "has_gas", "imp_cons",
              "margin_gross_pow_ele", "margin_net_pow_ele", "nb_prod_act", "net_margin",
              "num_years_antig", "origin_up", "pow_max", "churn"]
) + " FROM accounts WHERE " + " AND ".join(f"({c} IS NULL OR {_iso_ok(c)})" for c in _DATES)

LOAD_PRICE_HISTORY_SQL = f"""
SELECT id, {_iso_date('price_date')} AS price_date, price_off_peak_var, price_peak_var,
       price_mid_peak_var, price_off_peak_fix, price_peak_fix, price_mid_peak_fix
FROM price_history WHERE coalesce({_iso_ok('price_date')}, false)
"""

ACCOUNT_TENURE_MONTHS_SQL = f"""
WITH a AS ({LOAD_ACCOUNTS_SQL})
SELECT id,
  CAST(trunc(datediff('day', date_activ, date_end) / 365.2425) AS INT) AS tenure,
  CAST(trunc(datediff('day', date_activ, DATE '2016-01-01') / 30.436875) AS INT) AS months_activ,
  -CAST(trunc(datediff('day', date_end, DATE '2016-01-01') / 30.436875) AS INT) AS months_to_end,
  CAST(trunc(datediff('day', date_modif_prod, DATE '2016-01-01') / 30.436875) AS INT)
    AS months_modif_prod,
  CAST(trunc(datediff('day', date_renewal, DATE '2016-01-01') / 30.436875) AS INT)
    AS months_renewal
FROM a
"""

_MONTHS_SQL = f"""
WITH p AS ({LOAD_PRICE_HISTORY_SQL}),
m AS (SELECT id, price_date,
        avg(price_off_peak_var) AS off_peak_var, avg(price_peak_var) AS peak_var,
        avg(price_mid_peak_var) AS mid_peak_var, avg(price_off_peak_fix) AS off_peak_fix,
        avg(price_peak_fix) AS peak_fix, avg(price_mid_peak_fix) AS mid_peak_fix
      FROM p GROUP BY id, price_date)
"""

OFFPEAK_DEC_JAN_DELTA_SQL = _MONTHS_SQL + """
SELECT id,
  arg_max(off_peak_var, price_date) FILTER (WHERE off_peak_var IS NOT NULL)
  - arg_min(off_peak_var, price_date) FILTER (WHERE off_peak_var IS NOT NULL)
    AS offpeak_diff_dec_january_energy,
  arg_max(off_peak_fix, price_date) FILTER (WHERE off_peak_fix IS NOT NULL)
  - arg_min(off_peak_fix, price_date) FILTER (WHERE off_peak_fix IS NOT NULL)
    AS offpeak_diff_dec_january_power
FROM m GROUP BY id
"""

PRICE_MEAN_SPREADS_SQL = f"""
WITH p AS ({LOAD_PRICE_HISTORY_SQL}),
y AS (SELECT id, avg(price_off_peak_var) AS opv, avg(price_peak_var) AS pv,
             avg(price_mid_peak_var) AS mv, avg(price_off_peak_fix) AS opf,
             avg(price_peak_fix) AS pf, avg(price_mid_peak_fix) AS mf FROM p GROUP BY id)
SELECT id, opv - pv AS off_peak_peak_var_mean_diff, pv - mv AS peak_mid_peak_var_mean_diff,
       opv - mv AS off_peak_mid_peak_var_mean_diff, opf - pf AS off_peak_peak_fix_mean_diff,
       pf - mf AS peak_mid_peak_fix_mean_diff, opf - mf AS off_peak_mid_peak_fix_mean_diff
FROM y
"""

PRICE_MAX_MONTHLY_SPREADS_SQL = _MONTHS_SQL + """
SELECT id,
  max(off_peak_var - peak_var) AS off_peak_peak_var_max_monthly_diff,
  max(peak_var - mid_peak_var) AS peak_mid_peak_var_max_monthly_diff,
  max(off_peak_var - mid_peak_var) AS off_peak_mid_peak_var_max_monthly_diff,
  max(off_peak_fix - peak_fix) AS off_peak_peak_fix_max_monthly_diff,
  max(peak_fix - mid_peak_fix) AS peak_mid_peak_fix_max_monthly_diff,
  max(off_peak_fix - mid_peak_fix) AS off_peak_mid_peak_fix_max_monthly_diff
FROM m GROUP BY id
"""

CUSTOMER_PRICE_RISES_SQL = f"""
WITH p AS ({LOAD_PRICE_HISTORY_SQL}),
m AS (SELECT id, price_date, {", ".join(f"avg({c}) AS {c}" for c in PRICE_COLUMNS)}
      FROM p GROUP BY id, price_date),
l AS (UNPIVOT m ON {", ".join(PRICE_COLUMNS)} INTO NAME price VALUE mean),
c AS (SELECT id, price, price_date,
             mean - lag(mean) OVER (PARTITION BY id, price ORDER BY price_date) AS change
      FROM l WHERE mean != 0),
x AS (SELECT *, max(change) OVER (PARTITION BY id, price) AS most FROM c WHERE change IS NOT NULL)
SELECT id, price, CASE WHEN max(most) > 1e-9 THEN max(most) ELSE 0 END AS rise,
       CASE WHEN max(most) > 1e-9 THEN min(price_date) FILTER (WHERE change >= most - 1e-9) END
         AS month, any_value(churn) AS churn
FROM x JOIN (SELECT id, churn FROM accounts) USING (id) GROUP BY id, price
"""

CHURN_RATE_BY_PRICE_RISE_SQL = f"""
SELECT price, rise > 0 AS rose, count(*) AS customers, avg(churn) AS churn_rate
FROM ({CUSTOMER_PRICE_RISES_SQL}) GROUP BY ALL
"""

PRICE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
    f"quantile_cont(v, 0.75) AS q75, max(v) AS max, count(*) FILTER (WHERE v = 0) AS zeros "
    f"FROM (SELECT CASE WHEN isnan({p}) THEN NULL ELSE {p} END AS v FROM price_history)"
    for p in PRICE_COLUMNS)

MONTHLY_PRICE_TREND_SQL = f"""
WITH p AS ({LOAD_PRICE_HISTORY_SQL})
SELECT price_date, count(*) AS rows, count(DISTINCT id) AS customers,
       {", ".join(f"avg({c}) AS {c}" for c in PRICE_COLUMNS)}
FROM p GROUP BY price_date
"""

CHURN_PRICE_SENSITIVITY_SQL = f"""
WITH f AS ({OFFPEAK_DEC_JAN_DELTA_SQL}),
m AS ({PRICE_MEAN_SPREADS_SQL}),
x AS ({PRICE_MAX_MONTHLY_SPREADS_SQL}),
a AS ({LOAD_ACCOUNTS_SQL}),
j AS (SELECT * FROM f JOIN m USING (id) JOIN x USING (id) JOIN (SELECT id, churn FROM a) USING (id)),
long AS (UNPIVOT j ON {", ".join(DELTA_COLUMNS + MEAN_DIFF_COLUMNS + MAX_DIFF_COLUMNS)}
         INTO NAME feature VALUE value)
SELECT feature, churn, count(value) AS customers, avg(value) AS mean FROM long GROUP BY ALL
"""
