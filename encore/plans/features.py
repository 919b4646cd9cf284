"""Account feature table: donation fields plus subscription-history aggregates.

Plan shape (see ``account_features``):

* subscriptions are scanned twice: once, through a map-side partial aggregate, to fit the
  category imputation (a small count table), and once for the per-account aggregate;
* the imputation lookup joins the rows by broadcast (size checked), so cleaning rows is a
  narrow stage;
* the per-account aggregate is one ``groupBy(account_id)`` -- sums, means, counts and the two
  modal codes in a single hash aggregate with partial aggregation, so a house account holding a
  large share of rows is collapsed map-side before the shuffle;
* accounts are cleaned in a narrow stage and grouped by account_id to verify the key (the same
  hash partitioning the join needs), then joined to the aggregate without further exchange of
  the aggregate side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import REFERENCE_YEAR
from encore.functions.scalar import (
    coerce_number,
    number_or_zero,
    parse_ymd_hms,
    season_part,
    yes_no_flag,
    years_before,
)
from encore.operators.impute import ImputationModel, fit_imputation
from encore.sources.storage import run_folder
from encore.sources.tables import SCHEMAS, normalize_nulls, read_table

DONATION_AMOUNTS = ("amount_donated_2013", "amount_donated_lifetime", "no_donations_lifetime")
ACCOUNT_FEATURES = DONATION_AMOUNTS + ("has_donated", "years_since_first_donation")
HISTORY_FEATURES = (
    "no_seats", "price_level", "subscription_tier", "years_since_subscription", "multiple_subs_binary",
    "subscription_count", "subscription_total_seats", "subscription_avg_price_level",
    "package_encoded", "section_encoded",
)
FEATURES = ACCOUNT_FEATURES + HISTORY_FEATURES
SPARSE_ACCOUNT_COLUMNS = ("shipping_zip_code", "shipping_city", "relationship")


# ---------------------------------------------------------------------------------------------
# accounts
# ---------------------------------------------------------------------------------------------

def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop named columns, failing on a name the table lacks (Spark would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}; table has {df.columns}")
    return df.drop(*columns)


def donation_amounts(accounts: DataFrame) -> DataFrame:
    """account_id and the three donation columns parsed as numbers; junk and null tokens give NULL."""
    a = normalize_nulls(accounts, DONATION_AMOUNTS)
    return a.select("account_id", *[coerce_number(c).alias(c) for c in DONATION_AMOUNTS])


def donation_presence(accounts: DataFrame) -> DataFrame:
    """account_id and has_donated: 1 when first_donated holds any value that is not a null token."""
    a = normalize_nulls(accounts, ["first_donated"])
    return a.select("account_id", F.col("first_donated").isNotNull().cast("long").alias("has_donated"))


def first_donation(accounts: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """account_id, first_donated_at, first_donated_year and years_since (NULL when unparsed)."""
    a = normalize_nulls(accounts, ["first_donated"])
    ts = parse_ymd_hms("first_donated")
    year = F.year(ts).cast("long")
    return a.select(
        "account_id", ts.alias("first_donated_at"), year.alias("first_donated_year"),
        years_before(reference_year, year).alias("years_since"),
    )


def clean_accounts(accounts: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """account_id, the five donation features and any added numeric columns, in one narrow projection."""
    a = normalize_nulls(accounts, DONATION_AMOUNTS + ("first_donated",))
    year = F.year(parse_ymd_hms("first_donated"))
    return a.select(
        "account_id",
        *[number_or_zero(c).alias(c) for c in DONATION_AMOUNTS],
        F.col("first_donated").isNotNull().cast("long").alias("has_donated"),
        F.coalesce(years_before(reference_year, year), F.lit(0)).cast("long").alias("years_since_first_donation"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in added_numbers(accounts)],
    )


def added_numbers(accounts: DataFrame) -> list[str]:
    """Numeric columns that an export adds to the declared account columns; each is a feature too."""
    declared = set(SCHEMAS["accounts"].names)
    return [f.name for f in accounts.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in declared]


def with_unique_key(df: DataFrame, key: str = "account_id") -> DataFrame:
    """Group by the key, stopping the job if a key is NULL or occurs more than once.

    The check is part of the plan, not a separate pass: the grouping shuffles on the key, which
    is also the partitioning the following join on that key needs.
    """
    values = [c for c in df.columns if c != key]
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in values])
    bad = F.col(key).isNull() | (F.col("_rows") > 1)
    check = F.when(bad, F.raise_error(F.concat(F.lit(f"null or repeated {key}: "),
                                                F.coalesce(F.col(key), F.lit("NULL")))))
    # The id makes the filter non-deterministic: Spark would otherwise drop NULL keys, which a
    # following join cannot match, before they are checked.
    return g.filter(F.coalesce(check.isNull(), F.lit(True)) & (F.monotonically_increasing_id() >= 0)).drop("_rows")


# ---------------------------------------------------------------------------------------------
# subscriptions
# ---------------------------------------------------------------------------------------------

def subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with null tokens replaced by NULL in every text column."""
    return normalize_nulls(subscriptions)


def clean_subscriptions(
    subscriptions: DataFrame, model: ImputationModel | None = None, reference_year: int = REFERENCE_YEAR
) -> DataFrame:
    """Impute, parse and encode every subscription row (one output row per input row)."""
    rows = subscription_rows(subscriptions)
    model = model or fit_imputation(rows)
    j = model.transform(rows)
    season_end = season_part("season", 2)
    return j.select(
        "account_id", "season",
        F.col("imputed_package").alias("package"),
        F.col("imputed_location").alias("location"),
        F.col("imputed_section").alias("section"),
        number_or_zero("imputed_price_level").alias("price_level"),
        number_or_zero("no_seats").alias("no_seats"),
        number_or_zero("subscription_tier").alias("subscription_tier"),
        season_part("season", 1).alias("season_start"),
        season_end.alias("season_end"),
        years_before(reference_year, season_end).alias("years_since_subscription"),
        yes_no_flag("multiple_subs").alias("multiple_subs_binary"),
        F.col("package_code").alias("package_encoded"),
        F.col("section_code").alias("section_encoded"),
        "recorded_at",
    )


def history_aggregates(clean: DataFrame) -> list:
    """The per-account aggregate expressions over cleaned subscription rows."""
    return [
        F.coalesce(F.sum("no_seats"), F.lit(0.0)).alias("no_seats"),
        F.avg("price_level").alias("price_level"),
        F.avg("subscription_tier").alias("subscription_tier"),
        F.avg("years_since_subscription").alias("years_since_subscription"),
        F.coalesce(F.sum("multiple_subs_binary"), F.lit(0)).cast("long").alias("multiple_subs_binary"),
        F.count(F.lit(1)).alias("subscription_count"),
        F.mode("package_encoded", True).alias("package_encoded"),
        F.mode("section_encoded", True).alias("section_encoded"),
    ]


def finish_history(agg: DataFrame) -> DataFrame:
    """Order the ten history features and add the two duplicate columns."""
    return agg.select(
        "account_id", "no_seats", "price_level", "subscription_tier", "years_since_subscription",
        "multiple_subs_binary", "subscription_count",
        F.col("no_seats").alias("subscription_total_seats"),
        F.col("price_level").alias("subscription_avg_price_level"),
        F.col("package_encoded").cast("long").alias("package_encoded"),
        F.col("section_encoded").cast("long").alias("section_encoded"),
    )


def subscription_features(clean: DataFrame) -> DataFrame:
    """Ten history features per non-null account_id from cleaned subscription rows."""
    agg = clean.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(*history_aggregates(clean))
    return finish_history(agg)


def account_features(
    accounts: DataFrame, subscriptions: DataFrame, reference_year: int = REFERENCE_YEAR,
    model: ImputationModel | None = None,
) -> DataFrame:
    """The feature table: one row per account, zeros for accounts without history.

    It has 16 columns, and any numeric columns added to the accounts after them.
    """
    history = subscription_features(clean_subscriptions(subscriptions, model, reference_year))
    accts = with_unique_key(clean_accounts(accounts, reference_year))
    joined = accts.join(history, "account_id", "left")
    return joined.na.fill(0, list(HISTORY_FEATURES)).select("account_id", *FEATURES, *added_numbers(accounts))


def write_account_features(
    accounts: DataFrame, subscriptions: DataFrame, output: str, reference_year: int = REFERENCE_YEAR,
) -> tuple[DataFrame, ImputationModel]:
    """Write ``features`` and the code ``vocabulary`` under ``output``.

    Returns the feature table as written, so that later steps do not build it again, and the fitted
    imputation.
    """
    model = fit_imputation(subscription_rows(subscriptions))
    model.vocabulary.write.mode("overwrite").parquet(f"{output}/vocabulary")
    account_features(accounts, subscriptions, reference_year, model).write.mode("overwrite").parquet(f"{output}/features")
    return accounts.sparkSession.read.parquet(f"{output}/features"), model


def attach_history(accounts: DataFrame, subscriptions: DataFrame, reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """Clean accounts left-joined to their history features, unfilled (NULL without history)."""
    history = subscription_features(clean_subscriptions(subscriptions, None, reference_year))
    accts = clean_accounts(accounts, reference_year)
    return accts.join(history, "account_id", "left").select("account_id", *FEATURES)


# ---------------------------------------------------------------------------------------------
# jobs over a table location
# ---------------------------------------------------------------------------------------------

def _acc(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "accounts")


def _subs(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "subscriptions")


def run_drop_account_columns(spark, location):
    """Accounts without the sparse shipping and relationship columns."""
    return drop_columns(_acc(spark, location), SPARSE_ACCOUNT_COLUMNS)


def run_donation_presence_flag(spark, location):
    return donation_presence(_acc(spark, location))


def run_coerce_donation_amounts(spark, location):
    return donation_amounts(_acc(spark, location))


def run_parse_first_donated(spark, location):
    return first_donation(_acc(spark, location))


def run_clean_accounts(spark, location):
    return clean_accounts(_acc(spark, location))


def run_split_season(spark, location):
    """Season start and end years of every subscription row; a malformed season stops the job."""
    s = _subs(spark, location)
    end = season_part("season", 2)
    return s.select(
        "account_id", "season", season_part("season", 1).alias("season_start"), end.alias("season_end"),
        years_before(REFERENCE_YEAR, end).alias("years_since_subscription"),
    )


def run_map_multiple_subs(spark, location):
    s = _subs(spark, location)
    return s.select("account_id", F.col("multiple_subs"),
                    yes_no_flag(F.col("multiple_subs")).alias("multiple_subs_binary"))


def run_fill_numeric_zero(spark, location):
    s = subscription_rows(_subs(spark, location))
    return s.select("account_id", "season", number_or_zero("no_seats").alias("no_seats"),
                    number_or_zero("subscription_tier").alias("subscription_tier"))


def run_global_modes(spark, location):
    """Most frequent value of package, location, section and price_level over all rows."""
    return fit_imputation(subscription_rows(_subs(spark, location))).global_modes


def run_group_modes(spark, location):
    """Section mode and row count of every (price_level, filled location) group."""
    return fit_imputation(subscription_rows(_subs(spark, location))).section_modes.select(
        "price_level", "location", "row_count", "section_mode")


def _imputed(spark, location):
    rows = subscription_rows(_subs(spark, location))
    return fit_imputation(rows).transform(rows)


def run_fill_global_mode(spark, location):
    j = _imputed(spark, location)
    return j.select("account_id", "season", F.col("imputed_package").alias("package"),
                    F.col("imputed_location").alias("location"))


def run_fill_section_by_group(spark, location):
    j = _imputed(spark, location)
    return j.select("account_id", "season", F.col("imputed_location").alias("location"), "price_level",
                    F.col("imputed_section").alias("section"))


def run_fill_price_by_group(spark, location):
    j = _imputed(spark, location)
    return j.select("account_id", "season", F.col("imputed_location").alias("location"),
                    F.col("imputed_section").alias("section"), F.col("imputed_price_level").alias("price_level"))


def run_lookup_with_default(spark, location):
    """Null-section rows with the section looked up by (price_level, location), global default if absent."""
    j = _imputed(spark, location).filter(F.col("section").isNull())
    return j.select("account_id", "season", "price_level", F.col("imputed_location").alias("location"),
                    F.coalesce("section_matched", F.lit(False)).alias("matched"),
                    F.col("imputed_section").alias("section"))


def run_label_encode_categories(spark, location):
    return fit_imputation(subscription_rows(_subs(spark, location))).vocabulary


def run_clean_subscriptions(spark, location):
    return clean_subscriptions(_subs(spark, location))


def run_entity_modes(spark, location):
    c = clean_subscriptions(_subs(spark, location)).filter(F.col("account_id").isNotNull())
    return c.groupBy("account_id").agg(
        F.mode("package_encoded", True).cast("long").alias("package_encoded"),
        F.mode("section_encoded", True).cast("long").alias("section_encoded"),
    )


def run_seats_sum_per_account(spark, location):
    return run_subscription_features(spark, location).select("account_id", "no_seats", "multiple_subs_binary")


def run_means_per_account(spark, location):
    return run_subscription_features(spark, location).select(
        "account_id", "price_level", "subscription_tier", "years_since_subscription")


def run_subscription_counts(spark, location):
    """Rows per non-null account_id; partial aggregation keeps the house account's share map-side."""
    s = normalize_nulls(_subs(spark, location).select("account_id"))
    return s.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscription_count"))


def run_subscription_features(spark, location):
    return subscription_features(clean_subscriptions(_subs(spark, location)))


def run_join_entity_features(spark, location):
    return attach_history(_acc(spark, location), _subs(spark, location))


def run_account_features(spark, location, output: str | None = None):
    """The feature table, written with its code vocabularies to ``output`` or a new shared folder."""
    folder = output or run_folder(spark, "account-features")
    return write_account_features(_acc(spark, location), _subs(spark, location), folder)[0]
