"""Typed, validated tables from the raw inputs.

Each loader returns a :class:`Loaded` pair: the clean rows and a quarantine
of the rows set aside, with the reason. Nothing is materialised here; the
caller decides whether to write, cache or keep composing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlens.functions import col, is_iso_date_text, strict_date
from marketlens.session import scratch_path
from marketlens.sources.tables import SURVEY_ATTRIBUTES, read_table, write_table

ACCOUNT_DATE_COLUMNS = ["date_activ", "date_end", "date_modif_prod", "date_renewal"]


@dataclass
class Loaded:
    """Clean rows, quarantined rows and lazily computed load statistics."""

    valid: DataFrame
    quarantine: DataFrame
    stats: DataFrame | None = None

    def write(self, out_dir: str, name: str) -> None:
        """Write the clean table and its quarantine side by side."""
        write_table(self.valid, os.path.join(out_dir, name))
        write_table(self.quarantine, os.path.join(out_dir, f"{name}_quarantine"))

    def written(self, name: str) -> DataFrame:
        """Write both tables to a new shared folder; the clean one, read from there."""
        folder = scratch_path(self.valid.sparkSession, "tables", unique=True)
        self.write(folder, name)
        return self.valid.sparkSession.read.parquet(os.path.join(folder, name))


def _first_bad_date(columns: list[str]) -> Column:
    """Name of the first column whose text is present but malformed."""
    expr = None
    for name in columns:
        bad = col(name).isNotNull() & ~is_iso_date_text(col(name))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr


def accounts_checked(raw: DataFrame) -> DataFrame:
    """Raw accounts with ``_bad_column``: null for a clean row."""
    return raw.withColumn("_bad_column", _first_bad_date(ACCOUNT_DATE_COLUMNS))


def load_accounts_from(raw: DataFrame) -> Loaded:
    checked = accounts_checked(raw)
    valid = checked.where(F.col("_bad_column").isNull()).select(
        *[strict_date(col(c)).alias(c) if c in ACCOUNT_DATE_COLUMNS else col(c)
          for c in raw.columns])
    quarantine = checked.where(F.col("_bad_column").isNotNull()).select(
        "id", F.col("_bad_column").alias("bad_column"),
        F.coalesce(*[F.when(F.col("_bad_column") == c, col(c)) for c in ACCOUNT_DATE_COLUMNS])
        .alias("bad_text"))
    return Loaded(valid, quarantine)


def load_accounts(spark: SparkSession, base_dir: str) -> Loaded:
    """Customers with their four date texts parsed to dates.

    A row whose date text is present but not strict ``yyyy-MM-dd`` (or not a
    real calendar date) goes to the quarantine with its id, the first bad
    column in column order and that text. Text columns are copied unchanged.
    """
    return load_accounts_from(read_table(spark, base_dir, "accounts"))


def load_price_history_from(raw: DataFrame) -> Loaded:
    ok = is_iso_date_text(F.col("price_date"))
    good = F.coalesce(ok, F.lit(False))
    valid = raw.where(good).withColumn("price_date", strict_date(F.col("price_date")))
    quarantine = raw.where(~good)
    return Loaded(valid, quarantine)


def load_price_history(spark: SparkSession, base_dir: str) -> Loaded:
    """Monthly tariff prices with ``price_date`` parsed to a date.

    Every row with a well-formed date is kept, repeats included, because
    repeated readings are averaged downstream. Malformed or empty dates go to
    the quarantine with their original text.
    """
    return load_price_history_from(read_table(spark, base_dir, "price_history"))


def complete_row(df: DataFrame) -> Column:
    """True when no column is null (NaN counts as null in floating columns)."""
    conds = []
    for field in df.schema.fields:
        c = col(field.name)
        cond = c.isNotNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(c)
        conds.append(cond)
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def load_registrations_from(raw: DataFrame) -> Loaded:
    complete = raw.where(complete_row(raw))
    # Copies of a vehicle are identical rows, so one row per key is exact.
    valid = complete.dropDuplicates(["dol_vehicle_id"])
    quarantine = raw.where(~complete_row(raw))
    stats = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~complete_row(raw)).alias("incomplete_rows"),
    )
    return Loaded(valid, quarantine, stats)


def load_registrations(spark: SparkSession, base_dir: str) -> Loaded:
    """Complete, de-duplicated vehicle registrations.

    A row is complete when no column is null or NaN; empty text and 0 are
    values. Repeated submissions of a vehicle are identical rows and count
    once. ``stats`` holds raw rows and incomplete rows dropped; see
    :func:`registration_load_report` for the repeats removed.
    """
    return load_registrations_from(read_table(spark, base_dir, "registrations"))


def like_number(like: Column) -> Column:
    """Liking text to an integer in -5..5, else null.

    Blanks around the text, one leading plus sign and leading zeros are accepted.
    """
    text = F.regexp_replace(like, r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r"^\+", "")
    return F.when(text.rlike("^-?0*[0-5]$"), text.try_cast("int"))


def survey_checked(raw: DataFrame) -> DataFrame:
    """Distinct submissions with ``_bad_column``: the first unreadable answer.

    A repeated submission is identical in every column, so whole-row
    ``distinct`` removes it; it plans as a hash aggregate on all columns,
    which the survey's downstream jobs need anyway.
    """
    deduped = raw.distinct()
    expr = None
    for name in SURVEY_ATTRIBUTES:
        bad = ~F.coalesce(col(name).isin("Yes", "No"), F.lit(False))
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return deduped.withColumn("_bad_column", expr)


def respondents_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("_bad_column").isNull()).select(
        "respondent_id",
        *[F.when(col(a) == "Yes", 1).otherwise(0).cast("int").alias(a) for a in SURVEY_ATTRIBUTES],
        like_number(F.col("Like")).alias("like_n"),
        "Age", "VisitFrequency", "Gender", "submitted_at",
    )


def load_survey_from(raw: DataFrame) -> Loaded:
    checked = survey_checked(raw)
    valid = respondents_from_checked(checked)
    quarantine = checked.where(F.col("_bad_column").isNotNull()).select(
        "respondent_id", F.col("_bad_column").alias("bad_column"))
    return Loaded(valid, quarantine)


def load_survey(spark: SparkSession, base_dir: str) -> Loaded:
    """One row per complete respondent with answers coded 1/0.

    Repeated submissions count once. A respondent whose answer to any of the
    eleven attributes is not exactly ``Yes`` or ``No`` goes to the quarantine.
    ``like_n`` is the liking score as an integer, null when unreadable.
    """
    return load_survey_from(read_table(spark, base_dir, "survey_answers"))


def registration_load_report(loaded: Loaded) -> dict[str, int]:
    """Raw rows, incomplete rows dropped, repeats removed and vehicles kept."""
    raw_rows, incomplete = loaded.stats.first()
    vehicles = loaded.valid.count()
    return {
        "raw_rows": raw_rows,
        "incomplete_rows": incomplete,
        "repeated_rows": raw_rows - incomplete - vehicles,
        "vehicles": vehicles,
    }
