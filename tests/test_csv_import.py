"""Delivered CSV files become typed rows; what doesn't fit keeps its text."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from marketlens.sources import SCHEMAS, import_csv, read_table, write_csv

SCHEMA = "id long, name string, size double, seen timestamp_ntz"


def delivered(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return folder


def typed(spark, path, schema=SCHEMA):
    return import_csv(spark, path, spark.createDataFrame([], schema).schema)


def test_texts_come_back_unchanged(spark):
    # Made-up texts with every character that CSV treats in its own way.
    names = ["a,b", "", None, " pad ", 'q"uo"te\\', "line\nbreak\r\nx", "\r", "NA", "null", "é\\\"",
             '"', "\\", "#c", "\t", "''"]
    when = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(i, name, i / 7, when) for i, name in enumerate(names)] + [(None, None, None, None)]
    path = tempfile.mkdtemp(prefix="csv-") + "/t.csv"
    write_csv(spark.createDataFrame(rows, SCHEMA), path)
    loaded = typed(spark, path)
    assert sorted(map(tuple, loaded.valid.collect()), key=repr) == sorted(rows, key=repr)
    assert loaded.quarantine.count() == 0


def test_bad_records_keep_their_text(spark):
    # Made-up records: a field too few, one too many over two lines, a word for a number.
    path = delivered(a='id,name,size,seen\r\n1,x,2.0,2024-01-01T00:00:00\r\n2,x,2.0\r\n',
                     b='id,name,size,seen\n3,"two\nlines",1.0,,9\nunknown,"a ""b""",1.0,\n4,"",,\n')
    loaded = typed(spark, path)
    assert sorted(map(tuple, loaded.valid.collect())) == [
        (1, "x", 2.0, dt.datetime(2024, 1, 1)), (4, "", None, None)]
    found = {(r.record, os.path.basename(r.file)) for r in loaded.quarantine.collect()}
    assert found == {("2,x,2.0", "a.csv"), ('3,"two\nlines",1.0,,9', "b.csv"),
                     ('unknown,"a ""b""",1.0,', "b.csv")}


def test_columns_are_matched_by_name_in_each_file(spark):
    path = delivered(a="id,name,size,seen\n1,x,2.5,\n", b="\ufeffsize,note,seen,name,id\n3.5,hm,,y,2\n",
                     c="id,name,size,seen\n", d="")
    assert sorted(map(tuple, typed(spark, path).valid.collect())) == [
        (1, "x", 2.5, None), (2, "y", 3.5, None)]
    with pytest.raises(ValueError, match="size"):
        typed(spark, delivered(a="id,name,seen\n1,x,\n"))


def test_deliveries_without_records(spark):
    for path in (delivered(a=""), delivered(a="id,name,size,seen\n")):
        loaded = typed(spark, path)
        assert loaded.valid.count() == 0 and loaded.quarantine.count() == 0


def test_registrations_survive_a_delivery(spark, odd_dir):
    rows = read_table(spark, odd_dir, "registrations")
    path = tempfile.mkdtemp(prefix="csv-") + "/registrations.csv"
    write_csv(rows.repartition(3), path)
    loaded = import_csv(spark, path, SCHEMAS["registrations"])
    assert loaded.valid.schema == rows.schema and loaded.quarantine.isEmpty()
    assert loaded.valid.exceptAll(rows).isEmpty() and rows.exceptAll(loaded.valid).isEmpty()
