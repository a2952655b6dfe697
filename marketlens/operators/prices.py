"""Per-customer features from a monthly tariff price history.

All features derive from one (id, month) partial aggregate holding the sum
and count of each price. Means over all rows are then sums of sums over sums
of counts, and monthly means are sum / count, so the per-customer features
need only one more aggregation by id. Both aggregations combine map-side,
so a customer holding a large share of the rows does not skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = [
    "price_off_peak_var", "price_peak_var", "price_mid_peak_var",
    "price_off_peak_fix", "price_peak_fix", "price_mid_peak_fix",
]

# Band pairs compared in the spread features: (name, minuend band, subtrahend band).
BAND_PAIRS = [
    ("off_peak_peak", "off_peak", "peak"),
    ("peak_mid_peak", "peak", "mid_peak"),
    ("off_peak_mid_peak", "off_peak", "mid_peak"),
]


def month_sums(prices: DataFrame, key: str = "id", time: str = "price_date") -> DataFrame:
    """Per (key, month): row count, and the sum and non-null count of each price."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for p in PRICE_COLUMNS:
        aggs += [F.sum(p).alias(f"s_{p}"), F.count(p).alias(f"c_{p}")]
    return prices.groupBy(key, time).agg(*aggs)


def _mean(p: str) -> Column:
    return F.try_divide(F.col(f"s_{p}"), F.col(f"c_{p}"))


def month_means(prices: DataFrame, key: str = "id", time: str = "price_date") -> DataFrame:
    """Per (key, month): rows and the mean of each price over its non-null values."""
    sums = month_sums(prices, key, time)
    return sums.select(key, time, "rows", *[_mean(p).alias(p) for p in PRICE_COLUMNS])


def _first_last_delta(value: Column, time: str) -> Column:
    """Last minus first non-null value in time order."""
    order = F.when(value.isNotNull(), F.col(time))
    return F.max_by(value, order) - F.min_by(value, order)


def _spread(suffix: str, a: str, b: str, means: dict[str, Column]) -> Column:
    return means[f"price_{a}_{suffix}"] - means[f"price_{b}_{suffix}"]


def customer_price_features(prices: DataFrame, key: str = "id",
                            time: str = "price_date") -> DataFrame:
    """The fourteen price features per customer.

    * ``offpeak_diff_dec_january_{energy,power}``: last minus first monthly
      mean of the off-peak energy (var) and power (fix) price,
    * ``<pair>_{var,fix}_mean_diff``: differences of the yearly means of two
      bands, over all rows,
    * ``<pair>_{var,fix}_max_monthly_diff``: the largest signed monthly
      difference of the same two bands.
    """
    sums = month_sums(prices, key, time)
    monthly = {p: _mean(p) for p in PRICE_COLUMNS}
    diffs = {}
    for suffix in ("var", "fix"):
        for name, a, b in BAND_PAIRS:
            diffs[f"{name}_{suffix}"] = _spread(suffix, a, b, monthly)
    per_month = sums.select(
        key, time,
        *[monthly[p].alias(f"m_{p}") for p in ("price_off_peak_var", "price_off_peak_fix")],
        *[F.col(f"s_{p}") for p in PRICE_COLUMNS], *[F.col(f"c_{p}") for p in PRICE_COLUMNS],
        *[d.alias(f"d_{n}") for n, d in diffs.items()],
    )
    yearly = {p: F.try_divide(F.sum(f"s_{p}"), F.sum(f"c_{p}")) for p in PRICE_COLUMNS}
    aggs = [
        _first_last_delta(F.col("m_price_off_peak_var"), time)
        .alias("offpeak_diff_dec_january_energy"),
        _first_last_delta(F.col("m_price_off_peak_fix"), time)
        .alias("offpeak_diff_dec_january_power"),
    ]
    for suffix in ("var", "fix"):
        for name, a, b in BAND_PAIRS:
            aggs.append(_spread(suffix, a, b, yearly).alias(f"{name}_{suffix}_mean_diff"))
    for suffix in ("var", "fix"):
        for name, _, _ in BAND_PAIRS:
            aggs.append(F.max(f"d_{name}_{suffix}").alias(f"{name}_{suffix}_max_monthly_diff"))
    return per_month.groupBy(key).agg(*aggs)


MEAN_DIFF_COLUMNS = [f"{n}_{s}_mean_diff" for s in ("var", "fix") for n, _, _ in BAND_PAIRS]
MAX_DIFF_COLUMNS = [f"{n}_{s}_max_monthly_diff" for s in ("var", "fix") for n, _, _ in BAND_PAIRS]
DELTA_COLUMNS = ["offpeak_diff_dec_january_energy", "offpeak_diff_dec_january_power"]
