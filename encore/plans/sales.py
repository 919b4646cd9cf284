"""Selling a season: how fast its subscriptions come in, and how many seats past subscribers will take next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.scalar import number_or_zero, season_part
from encore.plans.features import clean_subscriptions, subscription_rows
from encore.sources.storage import materialize
from encore.sources.tables import read_table

#: Week 0 of a season begins on the first day of this month in the season's first year.
FIRST_MONTH = 9


def sales_pace(subscriptions: DataFrame) -> DataFrame:
    """What each season had sold by the end of every week, next to the season before at the same point.

    One row for each week from a season's first row to its last, weeks without rows included. `previous_*` are 0
    before the first sale of the season before, stay at its final totals after its last one, and are NULL if it
    has no rows. Repeated rows and rows without an account count; rows without a time do not.
    """
    start = season_part("season", 1)
    days = F.datediff(F.to_date("recorded_at"), F.make_date(start, F.lit(FIRST_MONTH), F.lit(1)))
    # One row for each season and calendar week is left from here on, however many subscriptions there are.
    weekly = materialize(
        subscription_rows(subscriptions).where("recorded_at is not null")
        .groupBy("season", start.alias("start"), F.floor(days / 7).cast("int").alias("week"))
        .agg(F.count("*").alias("subscriptions"), F.sum(number_or_zero("no_seats")).alias("seats")))
    spans = weekly.groupBy("season", "start").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    weeks = spans.select("season", "start", F.explode(F.sequence("first", "last")).alias("week"))
    so_far = Window.partitionBy("season").orderBy("week")
    totals = weeks.join(weekly, ["season", "start", "week"], "left").na.fill(0, ["subscriptions", "seats"]).select(
        "*", F.sum("subscriptions").over(so_far).alias("total_subscriptions"), F.sum("seats").over(so_far).alias("total_seats"))

    ends = spans.select((F.col("start") + 1).alias("start"), F.col("last").alias("previous_last"))
    reached = totals.select((F.col("start") + 1).alias("start"), F.col("week").alias("previous_week"),
                            F.col("total_subscriptions").alias("previous_subscriptions"), F.col("total_seats").alias("previous_seats"))
    placed = totals.join(ends, "start", "left").withColumn(
        "previous_week", F.when(F.col("previous_last").isNotNull(), F.least("week", "previous_last")))

    def previous(name: str):
        return F.when(F.col("previous_last").isNotNull(), F.coalesce(name, F.lit(0))).alias(name)

    return placed.join(reached, ["start", "previous_week"], "left").select(
        "season", "week", "subscriptions", "seats", "total_subscriptions", "total_seats",
        previous("previous_subscriptions"), previous("previous_seats"))


def seat_forecast(subscriptions: DataFrame, chances: DataFrame) -> DataFrame:
    """Seats that past subscribers are expected to take again in each venue and section, and their deviation.

    `chances` holds one row for each account that counts: `account_id` and `chance`, the probability that it buys
    again. An account then takes all seats of its last season, repeated rows included, independently of the
    others. A section that stays unknown has rows of its own. No accounts give no rows.
    """
    places = ["location", "section"]
    # A few rows for each account, so an account with a large share of all subscriptions shrinks before it moves.
    held = clean_subscriptions(subscriptions).groupBy("account_id", "season_start", *places).agg(F.sum("no_seats").alias("seats"))
    latest = held.withColumn("last", F.max("season_start").over(Window.partitionBy("account_id"))).where("season_start = last")
    seats, chance = F.col("seats"), F.col("chance")
    return latest.join(chances.select("account_id", "chance"), "account_id").groupBy(*places).agg(
        F.count("*").alias("accounts"), F.sum(seats).alias("last_seats"), F.sum(chance * seats).alias("expected_seats"),
        F.sqrt(F.sum(chance * (1 - chance) * seats * seats)).alias("deviation"))


# ---------------------------------------------------------------------------------------------
# jobs over a table location
# ---------------------------------------------------------------------------------------------

def run_season_sales_pace(spark: SparkSession, location: str) -> DataFrame:
    return sales_pace(read_table(spark, location, "subscriptions"))
