"""CSV scans and sinks: round trips through files in a fresh folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from encore.sources import csv as C
from encore.plans.features import account_features
from encore.sources.tables import SCHEMAS, SchemaMismatch, load_tables, read_table
from tests.conftest import assert_same_rows, data_dir


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_latin1_quotes_and_tokens(spark):
    # made-up account rows with accents, quotes, commas, padding and null tokens
    rows = [("000123456", None, "01234", None, "  Zoë Harbor ", None, "N/A", "1,000", "#N/A", 'He said "hi", twice'),
            ("001ABC", "", "12345-6789", "ÉCLAIR", "Pellá Springs", "Board", "55", "70.76", "3", "2000-7-12 0:0:0")]
    df = spark.createDataFrame(rows, SCHEMAS["accounts"])
    path = fresh("accounts")
    C.write_csv(df, path, encoding="ISO-8859-1")
    back = sorted(map(tuple, C.read_csv(spark, path, SCHEMAS["accounts"], encoding="ISO-8859-1").collect()))
    want = [("000123456", None, "01234", None, "  Zoë Harbor ", None, None, "1,000", None, 'He said "hi", twice'),
            ("001ABC", None, "12345-6789", "ÉCLAIR", "Pellá Springs", "Board", "55", "70.76", "3", "2000-7-12 0:0:0")]
    assert back == sorted(want)


def test_headerless_lines_in_order(spark):
    path = fresh("lines")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("ID\n001A\n001B \n001A\n")
    got = [tuple(r) for r in C.read_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "ID"), (2, "001A"), (3, "001B "), (4, "001A")]


def test_sink_replaces_earlier_output(spark):
    path = fresh("submission")
    first = spark.createDataFrame([(1, "x", 0.5)], "request_no bigint, ID string, Predicted double")
    second = spark.createDataFrame([(1, "a", 0.1), (2, "a", 0.1), (3, "b", 1 / 3)],
                                   "request_no bigint, ID string, Predicted double")
    C.write_submission(first, path)
    C.write_submission(second, path, ordered=True)
    assert [tuple(r) for r in C.read_submission(spark, path).collect()] == [("a", 0.1), ("a", 0.1), ("b", 1 / 3)]
    header = [n for n in os.listdir(path) if n.endswith(".csv")]
    with open(os.path.join(path, header[0])) as f:
        assert f.readline().strip() == "ID,Predicted"


def test_columns_are_found_by_header_name(spark):
    location = fresh("export")
    tables = load_tables(spark, data_dir("odd"))
    for name in ("accounts", "subscriptions", "subscription_labels"):
        C.write_csv(tables[name].select(*reversed(tables[name].columns)), f"{location}/{name}.csv", encoding="ISO-8859-1")
    tables["scoring_requests"].select("account_id").coalesce(1).write.text(f"{location}/scoring_requests.csv")
    back = load_tables(spark, location, fmt="csv", encoding="ISO-8859-1")
    assert back["accounts"].columns == SCHEMAS["accounts"].names
    accounts, clean = (t["accounts"].where("account_id is not null").dropDuplicates(["account_id"]) for t in (back, tables))
    once = clean.select("account_id")
    want = account_features(clean, tables["subscriptions"]).join(once, "account_id", "left_semi")
    got = account_features(accounts, back["subscriptions"])
    cols = ["account_id", "no_seats", "price_level", "subscription_count", "package_encoded", "section_encoded"]
    assert_same_rows(got.select(*cols), want.select(*cols).collect())
    assert back["scoring_requests"].count() == tables["scoring_requests"].count()


def test_missing_column_and_missing_table(spark):
    location = fresh("export")
    C.write_csv(spark.createDataFrame([("a",)], "account_id string"), f"{location}/subscription_labels.csv")
    with pytest.raises(SchemaMismatch, match="label"):
        read_table(spark, location, "subscription_labels", "csv")
    with pytest.raises(SchemaMismatch, match="not found"):
        read_table(spark, location, "accounts", "csv")
