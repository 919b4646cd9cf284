"""Imputation rules on a hand-built subscription table."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators.impute import ImputationModel, fit_imputation
from encore.plans.features import clean_subscriptions, subscription_features
from encore.sources.storage import run_folder
from encore.sources.tables import SCHEMAS

COLS = ["account_id", "season", "package", "no_seats", "location", "section", "price_level",
        "subscription_tier", "multiple_subs", "recorded_at"]


def rows(spark, data):
    """Subscription rows from (account, package, location, section, price) tuples."""
    full = [(a, "2012-2013", p, "2", loc, sec, pr, "1", "yes", None) for a, p, loc, sec, pr in data]
    return spark.createDataFrame(full, SCHEMAS["subscriptions"])


DATA = [
    ("a", "Full", "Hall", "Box", "1"),
    ("a", "Full", "Hall", "Box", "1"),
    ("a", "Trio", "Hall", "Tier", "1"),
    ("a", "Trio", "Hall", "Tier", "1"),      # Box and Tier tie in (1, Hall): Box wins
    ("b", None, None, None, "1"),            # package, location from modes; section from group (1, Hall)
    ("b", "Trio", "Park", None, "2"),        # group (2, Park) has no section: stays null
    ("c", "Trio", "Park", None, None),       # no price: global section mode, then no group price
    ("c", "trio", "Hall", "Box", None),      # price from group (Box, Hall)
    (None, "Full", "Hall", "Tier", "3"),
]


def test_rules(spark):
    model = fit_imputation(rows(spark, DATA))
    got = model.transform(rows(spark, DATA)).select(
        "account_id", "imputed_package", "imputed_location", "imputed_section", "imputed_price_level",
        "section_matched").collect()
    by = [tuple(r) for r in got]
    assert ("b", "Trio", "Hall", "Box", "1", True) in by
    assert ("b", "Trio", "Park", None, "2", True) in by
    # global section mode: Box (3 rows) against Tier (3 rows): tie to the smaller text; the group
    # (Box, Park) has no price at all, so the price stays null
    assert ("c", "Trio", "Park", "Box", None, False) in by
    # group (Box, Hall) has prices 1, 1; the null price takes 1
    assert ("c", "trio", "Hall", "Box", "1", False) in by


def test_codes_sorted_with_null_last(spark):
    model = fit_imputation(rows(spark, DATA))
    vocab = {(r.column_name, r.value): r.code for r in model.vocabulary.collect()}
    assert vocab[("package", "Full")] == 0 and vocab[("package", "Trio")] == 1 and vocab[("package", "trio")] == 2
    assert vocab[("section", "Box")] == 0 and vocab[("section", "Tier")] == 1 and vocab[("section", None)] == 2


def test_distributed_fit_equals_local_fit(spark):
    subs = rows(spark, DATA)
    local = fit_imputation(subs)
    spread = fit_imputation(subs, max_broadcast_rows=1)
    cols = ["package", "location", "section", "price_level", "imputed_package", "imputed_location",
            "imputed_section", "imputed_price_level", "section_matched", "package_code", "section_code"]
    a = sorted(map(tuple, local.lookup.select(*cols).collect()), key=repr)
    b = sorted(map(tuple, spread.lookup.select(*cols).collect()), key=repr)
    assert a == b
    for name in ("global_modes", "section_modes", "price_modes", "vocabulary"):
        x = sorted(map(tuple, getattr(local, name).collect()), key=repr)
        y = sorted(map(tuple, getattr(spread, name).collect()), key=repr)
        assert x == y, name


def test_house_account_like_skew(spark):
    data = [("house", "Full", "Hall", "Box", "1")] * 500 + [("x", "Trio", "Hall", "Tier", "2")] * 3
    feats = {r.account_id: r for r in subscription_features(clean_subscriptions(rows(spark, data))).collect()}
    assert feats["house"].subscription_count == 500 and feats["house"].no_seats == 1000.0
    assert feats["x"].subscription_count == 3 and feats["x"].price_level == 2.0
    assert feats["house"].multiple_subs_binary == 500


def test_saved_statistics_keep_every_present_value(spark):
    fit_imputation(rows(spark, DATA)).save(path := run_folder(spark, "imputation"))
    later = [
        ("d", "Full", "Park", "Tier", "9"),   # known values in a combination never seen, and a new price
        ("d", "Solo", "Hall", "Loge", "1"),   # a package and a section without codes
        ("d", None, "Hall", None, "1"),       # filled as at fit time
        ("d", "Full", "Park", None, "9"),     # a group never seen takes the overall mode
    ]
    got = {(r.package, r.section, r.price_level): r
           for r in ImputationModel.load(spark, path).transform(rows(spark, later)).collect()}
    r = got["Full", "Tier", "9"]
    assert (r.imputed_package, r.imputed_location, r.imputed_section, r.imputed_price_level) == ("Full", "Park", "Tier", "9")
    assert (r.package_code, r.section_code) == (0, 1)
    r = got["Solo", "Loge", "1"]
    assert (r.imputed_package, r.imputed_section, r.package_code, r.section_code) == ("Solo", "Loge", 3, 3)
    r = got[None, None, "1"]
    assert (r.imputed_package, r.imputed_section, r.section_matched) == ("Trio", "Box", True)
    r = got["Full", None, "9"]
    assert (r.imputed_section, r.section_matched) == ("Box", False)
