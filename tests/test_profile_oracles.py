"""Customer-profile queries against their DuckDB statements."""

import pytest

from marketlens.plans import churn_profile as cp
from tests.oracle import compare, duck

CASES = [
    (cp.churn_share, cp.CHURN_SHARE_SQL, ["churn"]),
    (cp.churn_share_by_channel, cp.CHURN_SHARE_BY_CHANNEL_SQL, ["channel_sales"]),
    (cp.churn_share_by_dimension, cp.CHURN_SHARE_BY_DIMENSION_SQL, ["dimension", "value"]),
    (cp.churn_rate_by_gas, cp.CHURN_RATE_BY_GAS_SQL, ["has_gas"]),
    (cp.churn_rate_by_tenure, cp.CHURN_RATE_BY_TENURE_SQL, ["tenure"]),
    (cp.channel_counts, cp.CHANNEL_COUNTS_SQL, ["column", "value"]),
    (cp.account_table_info, cp.ACCOUNT_TABLE_INFO_SQL, ["column"]),
    (cp.account_null_counts, cp.ACCOUNT_NULL_COUNTS_SQL, ["column"]),
    (cp.consumption_describe, cp.CONSUMPTION_DESCRIBE_SQL, ["column"]),
    (cp.skewed_log_transform, cp.SKEWED_LOG_TRANSFORM_SQL, ["column", "stage"]),
    (cp.consumption_class_histogram, cp.CONSUMPTION_CLASS_HISTOGRAM_SQL,
     ["column", "bin", "churn"]),
    (cp.consumption_box_stats, cp.CONSUMPTION_BOX_STATS_SQL, ["column"]),
    (cp.margin_outliers, cp.MARGIN_OUTLIERS_SQL, ["id", "column"]),
    (cp.consumption_density_histogram, cp.CONSUMPTION_DENSITY_HISTOGRAM_SQL, ["series", "bin"]),
    (cp.consumption_kernel_density, cp.CONSUMPTION_KERNEL_DENSITY_SQL, ["series", "point"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql, keys):
    base = request.getfixturevalue(folder)
    compare(query(spark, base), sql, duck(base), keys)
