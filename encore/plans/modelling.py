"""The table that a modeller starts from: every account's features, its label and whether it is to be scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.features import account_features
from encore.plans.scoring import drop_header_request
from encore.sources.exports import load_exports


def modelling_table(accounts: DataFrame, subscriptions: DataFrame, labels: DataFrame, requests: DataFrame) -> DataFrame:
    """account_features with ``label`` (NULL without one) and ``requested``, one row for each account."""
    wanted = drop_header_request(requests).select("account_id", F.lit(True).alias("requested")).distinct()
    known = account_features(accounts, subscriptions).join(labels.select("account_id", "label"), "account_id", "left")
    return known.join(wanted, "account_id", "left").withColumn("requested", F.coalesce("requested", F.lit(False)))


def project_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table of the CSV exports in ``folder``."""
    tables = load_exports(spark, folder)
    return modelling_table(*(tables[name] for name in ("accounts", "subscriptions", "subscription_labels", "scoring_requests")))
