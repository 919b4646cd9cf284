"""Gains, feature importance, CSV exports and added account columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.operators.metrics import gains_table
from encore.plans.features import FEATURES, account_features
from encore.plans.modelling import modelling_table, project_from_exports
from encore.plans.training import write_training_matrix
from encore.sources.csv import write_csv
from encore.sources.exports import FILES, REQUESTS, export_name
from encore.sources.storage import run_folder
from encore.sources.tables import SCHEMAS, SchemaMismatch, check_schema, read_table
from tests.conftest import assert_same_rows, data_dir


def test_gains_equal_a_count_of_better_rows(spark):
    scores = [i * i % 11 / 10 for i in range(37)] + [0.9] * 15
    rows = [(int(i % 3 == 0), p) for i, p in enumerate(scores)]
    bands = {}
    for label, p in rows:
        bands.setdefault(1 + 10 * sum(q > p for _, q in rows) // len(rows), []).append((label, p))
    buyers, so_far, want = sum(label for label, _ in rows), 0, []
    for band, held in sorted(bands.items()):
        own = sum(label for label, _ in held)
        so_far += own
        want.append((band, len(held), own, sum(p for _, p in held) / len(held), own / len(held), so_far / buyers, own / len(held) / (buyers / len(rows))))
    df = spark.createDataFrame([*rows, (1, None), (0, float("nan"))], "label int, score double")
    found = gains_table(df)
    assert_same_rows(found, want)
    assert want[-1][5] == 1.0
    stretched = gains_table(df.withColumn("score", F.exp(F.col("score") * 3))).drop("mean_score")
    assert_same_rows(stretched, found.drop("mean_score").collect())
    alone = gains_table(df.where("label = 0")).collect()
    assert all(r.captured is None and r.lift is None and r.response_rate == 0 for r in alone)
    assert gains_table(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def exports(spark):
    """A folder of exports whose columns are in reverse order."""
    folder = run_folder(spark, "exports")
    for name, file, encoding, absent in FILES:
        rows = read_table(spark, data_dir("sf0.001"), name).drop(*absent)
        write_csv(rows.select(*[F.col(c).alias(export_name(c)) for c in reversed(rows.columns)]), f"{folder}/{file}", encoding)
    read_table(spark, data_dir("sf0.001"), "scoring_requests").orderBy("request_no").coalesce(1).select("account_id").write.text(f"{folder}/{REQUESTS}")
    return folder


def test_exports_give_the_features_of_the_tables(spark, exports):
    tables = [read_table(spark, data_dir("sf0.001"), n) for n in ("accounts", "subscriptions", "subscription_labels", "scoring_requests")]
    found = project_from_exports(spark, exports)
    assert_same_rows(found, modelling_table(*tables).collect())
    assert found.columns == ["account_id", *FEATURES, "label", "requested"]
    wanted = {r.account_id for r in tables[3].collect()} - {"ID"}
    assert {r.account_id for r in found.where("requested").collect()} == wanted & {r.account_id for r in tables[0].collect()}


def test_missing_files_and_columns_are_named(spark, exports):
    with pytest.raises(SchemaMismatch, match="account.csv not found"):
        project_from_exports(spark, run_folder(spark, "nothing"))
    folder = run_folder(spark, "exports")
    write_csv(spark.read.option("header", True).csv(f"{exports}/account.csv").drop("first.donated"), f"{folder}/account.csv")
    with pytest.raises(SchemaMismatch, match="first.donated"):
        project_from_exports(spark, folder)


def test_added_numbers_are_scaled_and_added_texts_dropped(spark):
    accounts, subscriptions, labels = (read_table(spark, data_dir("sf0.001"), n) for n in ("accounts", "subscriptions", "subscription_labels"))
    more = accounts.withColumn("visits", F.length("billing_city")).withColumn("note", F.lit("12"))
    check_schema("accounts", more.schema, SCHEMAS["accounts"])
    folder = run_folder(spark, "matrix")
    found = write_training_matrix(more, subscriptions, labels, folder)
    assert found.columns == ["account_id", "label", *FEATURES, "visits"]
    plain = account_features(accounts, subscriptions).join(labels, "account_id").select("account_id", "amount_donated_lifetime")
    assert spark.read.parquet(f"{folder}/scaler").count() == len(FEATURES) + 1
    spread = found.agg(F.avg("visits"), F.stddev_pop("visits"), F.count("*")).first()
    assert abs(spread[0]) < 1e-9 and abs(spread[1] - 1) < 1e-9 and spread[2] == plain.count()
