"""Loaders on made-up odd rows, and streaming jobs stopped and restarted."""

import datetime as dt
import os
import tempfile

from marketlens.sources import SCHEMAS
from marketlens.sources.loaders import (
    load_accounts_from,
    load_price_history_from,
    load_registrations_from,
    load_survey_from,
)


def _accounts(spark, rows):
    schema = SCHEMAS["accounts"]
    full = []
    for r in rows:
        base = {f.name: None for f in schema.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_load_accounts_quarantines_first_bad_date(spark):
    # Made-up customers with well-formed, missing and malformed date texts.
    good = {"id": "a", "date_activ": "2010-01-31", "date_end": "2016-02-29", "churn": 0}
    rows = [
        good,
        {**good, "id": "b", "date_modif_prod": None, "date_renewal": None},
        {**good, "id": "c", "date_end": "2015-02-31"},
        {**good, "id": "d", "date_activ": " 2010-01-01", "date_renewal": "2015-13-01"},
        {**good, "id": "e", "date_modif_prod": "20100101"},
        {**good, "id": "f", "date_renewal": ""},
    ]
    loaded = load_accounts_from(_accounts(spark, rows))
    valid = {r["id"]: r for r in loaded.valid.collect()}
    assert set(valid) == {"a", "b"} and valid["a"]["date_end"] == dt.date(2016, 2, 29)
    bad = {r["id"]: r["bad_column"] for r in loaded.quarantine.collect()}
    assert bad == {"c": "date_end", "d": "date_activ", "e": "date_modif_prod",
                   "f": "date_renewal"}


def test_load_price_history_keeps_repeats(spark):
    # Made-up price rows: a repeat, a malformed month and an empty month.
    schema = SCHEMAS["price_history"]
    rows = [("x", "2015-01-01", 1.0, 0.0, 0.0, 2.0, 0.0, 0.0)] * 2 + [
        ("x", "2015/02/01", 1.0, 0.0, 0.0, 2.0, 0.0, 0.0),
        ("y", "", None, None, None, None, None, None)]
    loaded = load_price_history_from(spark.createDataFrame(rows, schema))
    assert loaded.valid.count() == 2 and loaded.quarantine.count() == 2


def _registrations(spark, rows):
    schema = SCHEMAS["registrations"]
    return spark.createDataFrame(rows, schema)


def _vehicle(vid, year=2020, county="K", when=dt.datetime(2020, 5, 1, 10), range_=10.0,
             vtype="Battery Electric Vehicle (BEV)"):
    return (vid, "VIN", county, "City", "CE", 1, year, "MAKE", "M", vtype, "elig",
            range_, 0.0, 1, "POINT (0 0)", "util", when)


def test_load_registrations_drops_incomplete_and_repeats(spark):
    # Made-up vehicles: a repeat, a NaN range and a missing county.
    rows = [_vehicle(1), _vehicle(1), _vehicle(2, range_=float("nan")), _vehicle(3, county=None),
            _vehicle(4)]
    loaded = load_registrations_from(_registrations(spark, rows))
    assert sorted(r["dol_vehicle_id"] for r in loaded.valid.collect()) == [1, 4]
    assert loaded.stats.first()["incomplete_rows"] == 2


def test_load_survey_recodes_and_quarantines(spark):
    schema = SCHEMAS["survey_answers"]
    yes = ["Yes"] * 11
    when = dt.datetime(2026, 3, 3)
    # Made-up submissions: a repeat, an unknown answer and several liking texts.
    rows = [(1, *yes, "+3", 30, "Never", "Male", when), (1, *yes, "+3", 30, "Never", "Male", when),
            (2, *(["No"] * 10 + ["yes"]), "1", 20, None, None, when),
            (3, *yes, " -5 ", None, None, "Female", when), (4, *yes, "I love it", 40, None, None,
                                                             when)]
    loaded = load_survey_from(spark.createDataFrame(rows, schema))
    got = {r["respondent_id"]: r["like_n"] for r in loaded.valid.collect()}
    assert got == {1: 3, 3: -5, 4: None}
    assert [r["bad_column"] for r in loaded.quarantine.collect()] == ["disgusting"]


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return folder
