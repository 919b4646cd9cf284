"""Declared schemas of the patron tables and their loading.

Every table is read lazily: a load only reads file footers, so later jobs prune columns and push
filters into the scan. Types are declared, never inferred from data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.scalar import null_token
from encore.sources.storage import path_exists

_S = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "accounts": T.StructType(
        [T.StructField(n, _S) for n in (
            "account_id", "shipping_zip_code", "billing_zip_code", "shipping_city", "billing_city",
            "relationship", "amount_donated_2013", "amount_donated_lifetime",
            "no_donations_lifetime", "first_donated",
        )]
    ),
    "subscriptions": T.StructType(
        [T.StructField(n, _S) for n in (
            "account_id", "season", "package", "no_seats", "location", "section", "price_level",
            "subscription_tier", "multiple_subs",
        )]
        + [T.StructField("recorded_at", T.TimestampNTZType())]
    ),
    "subscription_labels": T.StructType(
        [T.StructField("account_id", _S), T.StructField("label", T.IntegerType())]
    ),
    "scoring_requests": T.StructType(
        [T.StructField("request_no", T.LongType()), T.StructField("account_id", _S)]
    ),
    "concerts": T.StructType(
        [
            T.StructField("season", _S), T.StructField("concert_name", _S),
            T.StructField("set", T.LongType()), T.StructField("who", _S), T.StructField("what", _S),
        ]
    ),
}

REQUIRED_TABLES = ("accounts", "subscriptions", "subscription_labels", "scoring_requests")
OPTIONAL_TABLES = ("concerts",)


class SchemaMismatch(ValueError):
    """A table is missing, or a column has the wrong name or type."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def check_schema(name: str, actual: T.StructType, expected: T.StructType) -> None:
    """Raise SchemaMismatch naming the table and column when names or types differ.

    Accounts may have further columns: numeric ones become features, others are not used.
    """
    added = {f.name for f in actual.fields if name == "accounts"}
    got = [(f.name, f.dataType) for f in actual.fields if f.name not in added - set(expected.names)]
    want = [(f.name, f.dataType) for f in expected.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaMismatch(
            f"table {name}: columns {[n for n, _ in got]} differ from declared {[n for n, _ in want]}"
        )
    for (n, g), (_, w) in zip(got, want):
        if g != w:
            raise SchemaMismatch(f"table {name}: column {n} has type {g.simpleString()}, declared {w.simpleString()}")


def read_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet", encoding: str = "UTF-8"
) -> DataFrame:
    """Read one named table from ``location`` and check it against its declared schema.

    With ``fmt="csv"`` columns are matched by header name; the scoring requests are a file of ids
    without a header, numbered by line.
    """
    path = table_path(location, name, fmt)
    if not path_exists(spark, path):
        raise SchemaMismatch(f"table {name} not found at {path}")
    if fmt == "csv":
        from encore.sources.csv import read_csv, read_lines  # that module builds on this one
        if name == "scoring_requests":
            return read_lines(spark, path).withColumnRenamed("line_no", "request_no")
        return read_csv(spark, path, SCHEMAS[name], encoding)
    df = spark.read.format(fmt).load(path)
    check_schema(name, df.schema, SCHEMAS[name])
    return df


def load_tables(
    spark: SparkSession, location: str, names: Iterable[str] | None = None, fmt: str = "parquet", encoding: str = "UTF-8"
) -> dict[str, DataFrame]:
    """All required tables plus the optional ones that exist, keyed by name."""
    wanted = list(names) if names is not None else list(REQUIRED_TABLES + OPTIONAL_TABLES)
    out: dict[str, DataFrame] = {}
    for name in wanted:
        if name in OPTIONAL_TABLES and not path_exists(spark, table_path(location, name, fmt)):
            continue
        out[name] = read_table(spark, location, name, fmt, encoding)
    return out


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: table_name, row_count, column_count.

    The row counts are one aggregate per table, unioned; no data reaches the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace the export's null tokens by NULL in the given (default: all) text columns."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cols = set(columns) if columns is not None else text
    return df.select(*[null_token(F.col(c)).alias(c) if c in cols & text else F.col(c) for c in df.columns])


def run_load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load every project table from ``location`` and report rows and columns per table."""
    return load_report(load_tables(spark, location))
