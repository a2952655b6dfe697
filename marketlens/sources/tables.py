"""Declared schemas of the raw inputs and the readers and writers for them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS_SCHEMA = _schema(
    ("id", _S), ("channel_sales", _S), ("cons_12m", _D), ("cons_gas_12m", _D),
    ("cons_last_month", _D), ("date_activ", _S), ("date_end", _S),
    ("date_modif_prod", _S), ("date_renewal", _S), ("forecast_cons_12m", _D),
    ("forecast_cons_year", _D), ("forecast_discount_energy", _D),
    ("forecast_meter_rent_12m", _D), ("forecast_price_energy_off_peak", _D),
    ("forecast_price_energy_peak", _D), ("forecast_price_pow_off_peak", _D),
    ("has_gas", _S), ("imp_cons", _D), ("margin_gross_pow_ele", _D),
    ("margin_net_pow_ele", _D), ("nb_prod_act", _L), ("net_margin", _D),
    ("num_years_antig", _L), ("origin_up", _S), ("pow_max", _D), ("churn", _L),
)

PRICE_HISTORY_SCHEMA = _schema(
    ("id", _S), ("price_date", _S), ("price_off_peak_var", _D), ("price_peak_var", _D),
    ("price_mid_peak_var", _D), ("price_off_peak_fix", _D), ("price_peak_fix", _D),
    ("price_mid_peak_fix", _D),
)

REGISTRATIONS_SCHEMA = _schema(
    ("dol_vehicle_id", _L), ("vin_prefix", _S), ("county", _S), ("city", _S),
    ("state", _S), ("postal_code", _L), ("model_year", _L), ("make", _S), ("model", _S),
    ("electric_vehicle_type", _S), ("cafv_eligibility", _S), ("electric_range", _D),
    ("base_msrp", _D), ("legislative_district", _L), ("vehicle_location", _S),
    ("electric_utility", _S), ("registered_at", T.TimestampNTZType()),
)

SURVEY_SCHEMA = _schema(
    ("respondent_id", _L), ("yummy", _S), ("convenient", _S), ("spicy", _S),
    ("fattening", _S), ("greasy", _S), ("fast", _S), ("cheap", _S), ("tasty", _S),
    ("expensive", _S), ("healthy", _S), ("disgusting", _S), ("Like", _S), ("Age", _L),
    ("VisitFrequency", _S), ("Gender", _S), ("submitted_at", T.TimestampNTZType()),
)

STATE_INCENTIVES_SCHEMA = _schema(
    ("state", _S), ("capital", _S), ("subsidy", _D), ("road_tax", _D),
    ("petrol", _D), ("diesel", _D),
)

AIR_QUALITY_SCHEMA = _schema(
    ("state", _S), ("status", _S), ("aqi_us", _L), ("pm2_5", _L), ("pm10", _L),
    ("temp", _L), ("humid", _L),
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS_SCHEMA,
    "price_history": PRICE_HISTORY_SCHEMA,
    "registrations": REGISTRATIONS_SCHEMA,
    "survey_answers": SURVEY_SCHEMA,
    "state_incentives": STATE_INCENTIVES_SCHEMA,
    "air_quality": AIR_QUALITY_SCHEMA,
}

# The eleven perception attributes of the survey, in questionnaire order.
SURVEY_ATTRIBUTES = [
    "yummy", "convenient", "spicy", "fattening", "greasy", "fast",
    "cheap", "tasty", "expensive", "healthy", "disgusting",
]


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir`` (one parquet per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read one input table.

    With ``declared`` the table is read with its declared schema, so a file
    whose writer changed a type fails loudly instead of drifting silently.
    Tables without a declared schema are read as stored.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as a headed CSV folder that `import_csv` reads back unchanged.

    Null is an empty field and an empty text is quoted; microseconds stay.
    """
    (df.write.mode(mode).option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a typed table as parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
