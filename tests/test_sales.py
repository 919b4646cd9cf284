"""The weekly pace of sales and the seat forecast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.plans.sales import run_season_sales_pace, sales_pace, seat_forecast
from encore.plans.sales_sql import SALES_PACE_SQL
from encore.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck


def subscriptions(spark, rows):
    """Subscription rows with the given columns; the others are NULL."""
    given = spark.createDataFrame(rows, "account_id string, season string, location string, section string, no_seats string, recorded_at string")
    return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["subscriptions"]])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pace_matches_sql(spark, folder):
    found = run_season_sales_pace(spark, data_dir(folder))
    assert_same_rows(found, duck(data_dir(folder)).sql(SALES_PACE_SQL).fetchall())


def test_pace_of_short_and_missing_seasons(spark):
    # Made-up sales: 2001 sells in weeks -1 to 1, 2002 in weeks -2 and 3; nobody bought 2003.
    rows = [("a", "2001-2002", "2001-08-31 23:59:59", "2"), (None, "2001-2002", "2001-09-08 00:00:00", "x"), ("a", "2001-2002", "2001-09-14 23:59:59", "3"),
            ("a", "2002-2003", "2002-08-18 00:00:00", "1"), ("a", "2002-2003", "2002-09-22 00:00:00", "4"), ("a", "2004-2005", "2004-09-01 00:00:00", "5"),
            ("a", "2004-2005", None, "9")]
    found = sales_pace(subscriptions(spark, [(a, s, None, None, n, at) for a, s, at, n in rows]))
    assert_same_rows(found, [
        ("2001-2002", -1, 1, 2.0, 1, 2.0, None, None), ("2001-2002", 0, 0, 0.0, 1, 2.0, None, None), ("2001-2002", 1, 2, 3.0, 3, 5.0, None, None),
        ("2002-2003", -2, 1, 1.0, 1, 1.0, 0, 0.0), ("2002-2003", -1, 0, 0.0, 1, 1.0, 1, 2.0), ("2002-2003", 0, 0, 0.0, 1, 1.0, 1, 2.0),
        ("2002-2003", 1, 0, 0.0, 1, 1.0, 3, 5.0), ("2002-2003", 2, 0, 0.0, 1, 1.0, 3, 5.0), ("2002-2003", 3, 1, 4.0, 2, 5.0, 3, 5.0),
        ("2004-2005", 0, 1, 5.0, 1, 5.0, None, None)])


def test_forecast_of_made_up_accounts(spark):
    rows = [("a", "2010-2011", "Hall", "Box", "9"), ("a", "2011-2012", "Hall", "Box", "2"), ("a", "2011-2012", "Hall", "Box", "2"),
            ("b", "2009-2010", "Hall", "Box", "3"), ("b", "2009-2010", "Barn", "Pit", "1"), ("c", "2011-2012", "Barn", "Pit", "6"), (None, "2011-2012", "Barn", "Pit", "8")]
    chances = spark.createDataFrame([("a", 0.5), ("b", 1.0), ("never", 0.3)], "account_id string, chance double")
    found = seat_forecast(subscriptions(spark, [(*r, "2010-01-01 00:00:00") for r in rows]), chances)
    assert_same_rows(found, [("Hall", "Box", 2, 7.0, 5.0, 2.0), ("Barn", "Pit", 1, 1.0, 1.0, 0.0)])
    none = subscriptions(spark, [])
    assert seat_forecast(none, chances).count() == 0 and sales_pace(none).count() == 0
