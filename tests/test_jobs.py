"""The command-line jobs write their tables and report consistent counts."""

import os
import tempfile

import pandas as pd

from marketlens import jobs
from marketlens.sources import read_table, write_csv


def test_load_writes_clean_tables_and_quarantines(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="load-")
    report = jobs.load(spark, odd_dir, out)
    raw = pd.read_parquet(os.path.join(odd_dir, "accounts.parquet"))
    acc = report["accounts"]
    assert acc["rows"] + acc["quarantined"] == len(raw)
    prices = pd.read_parquet(os.path.join(odd_dir, "price_history.parquet"))
    assert report["price_history"]["rows"] + report["price_history"]["quarantined"] \
        == len(prices)
    reg = report["registrations"]
    assert reg["raw_rows"] == reg["incomplete_rows"] + reg["repeated_rows"] + reg["vehicles"]
    written = pd.read_parquet(os.path.join(out, "registrations"))
    assert written.dol_vehicle_id.is_unique


def test_load_gives_the_same_tables_from_csv_and_parquet(spark, odd_dir):
    source, a, b = (tempfile.mkdtemp(prefix="load-csv-") for _ in range(3))
    for name in ("accounts", "price_history", "registrations", "survey_answers"):
        rows = read_table(spark, odd_dir, name)
        write_csv(rows, os.path.join(source, f"{name}.csv"))
        rows.write.parquet(os.path.join(source, f"{name}.parquet"))
    assert jobs.load(spark, source, a, "csv") == jobs.load(spark, source, b)
    for name in ("accounts", "price_history", "respondents"):
        for table in (name, f"{name}_quarantine"):
            left, right = (spark.read.parquet(os.path.join(x, table)) for x in (a, b))
            assert left.schema == right.schema
            assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
