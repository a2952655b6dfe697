"""Price, feature, market and state queries against their DuckDB statements."""

import pytest

from marketlens.plans import churn_features as cf
from marketlens.plans import market as mk
from marketlens.plans import states as st
from marketlens.plans import survey as sv
from tests.oracle import compare, duck

CASES = [
    (cf.load_accounts, cf.LOAD_ACCOUNTS_SQL, ["id"]),
    (cf.load_price_history, cf.LOAD_PRICE_HISTORY_SQL, None),
    (cf.account_tenure_months, cf.ACCOUNT_TENURE_MONTHS_SQL, ["id"]),
    (cf.offpeak_dec_jan_delta, cf.OFFPEAK_DEC_JAN_DELTA_SQL, ["id"]),
    (cf.price_mean_spreads, cf.PRICE_MEAN_SPREADS_SQL, ["id"]),
    (cf.price_max_monthly_spreads, cf.PRICE_MAX_MONTHLY_SPREADS_SQL, ["id"]),
    (cf.price_describe, cf.PRICE_DESCRIBE_SQL, ["column"]),
    (cf.monthly_price_trend, cf.MONTHLY_PRICE_TREND_SQL, ["price_date"]),
    (cf.churn_price_sensitivity, cf.CHURN_PRICE_SENSITIVITY_SQL, ["feature", "churn"]),
    (cf.customer_price_rises, cf.CUSTOMER_PRICE_RISES_SQL, ["id", "price"]),
    (cf.churn_rate_by_price_rise, cf.CHURN_RATE_BY_PRICE_RISE_SQL, ["price", "rose"]),
    (mk.make_market_share_trend, mk.MAKE_MARKET_SHARE_TREND_SQL, ["model_year", "make"]),
    (mk.utility_vehicle_counts, mk.UTILITY_VEHICLE_COUNTS_SQL, ["utility"]),
    (sv.visit_answers_without_code, sv.VISIT_ANSWERS_WITHOUT_CODE_SQL, ["answer"]),
    (mk.load_registrations, mk.LOAD_REGISTRATIONS_SQL, ["dol_vehicle_id"]),
    (mk.registration_null_counts, mk.REGISTRATION_NULL_COUNTS_SQL, ["column"]),
    (mk.registrations_by_model_year, mk.REGISTRATIONS_BY_MODEL_YEAR_SQL, ["model_year"]),
    (mk.ev_type_counts, mk.EV_TYPE_COUNTS_SQL, ["ev_type"]),
    (mk.top_makes, mk.TOP_MAKES_SQL, ["rank"]),
    (mk.top_county_city_drilldown, mk.TOP_COUNTY_CITY_DRILLDOWN_SQL, ["rank"]),
    (mk.top_make_model_drilldown, mk.TOP_MAKE_MODEL_DRILLDOWN_SQL, ["rank"]),
    (mk.top_make_model_range, mk.TOP_MAKE_MODEL_RANGE_SQL, ["rank"]),
    (mk.top_county_vehicles, mk.TOP_COUNTY_VEHICLES_SQL, ["dol_vehicle_id"]),
    (mk.range_by_model_year, mk.RANGE_BY_MODEL_YEAR_SQL, ["model_year"]),
    (mk.electric_range_completion, mk.ELECTRIC_RANGE_COMPLETION_SQL, ["dol_vehicle_id"]),
    (mk.range_histogram, mk.RANGE_HISTOGRAM_SQL, ["bin"]),
    (mk.range_kernel_density, mk.RANGE_KERNEL_DENSITY_SQL, ["point"]),
    (st.state_indicator_ranks, st.STATE_INDICATOR_RANKS_SQL, ["indicator", "state"]),
    (st.state_subsidy_head_tail, st.STATE_SUBSIDY_HEAD_TAIL_SQL, ["end", "position"]),
    (st.state_profile_long, st.STATE_PROFILE_LONG_SQL, ["state", "metric"]),
    (st.fuel_price_box_stats, st.FUEL_PRICE_BOX_STATS_SQL, ["fuel"]),
    (st.air_quality_by_status, st.AIR_QUALITY_BY_STATUS_SQL, ["status"]),
    (st.air_quality_status_counts, st.AIR_QUALITY_STATUS_COUNTS_SQL, ["status"]),
    (st.air_quality_scaled, st.AIR_QUALITY_SCALED_SQL, ["state", "indicator"]),
    (st.state_indicator_scorecard, st.STATE_INDICATOR_SCORECARD_SQL, ["state"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql, keys):
    base = request.getfixturevalue(folder)
    compare(query(spark, base), sql, duck(base), keys)
