"""Streamed scoring drops the header line whichever file comes first."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators.impute import fit_imputation_from_counts
from encore.plans.features import FEATURES
from encore.streaming.scoring import score_request_stream


class ConstantScore:
    def score(self, features, keep):
        return features.select(*keep, F.lit(0.5).alias("probability"))


def test_header_in_a_late_file(spark, tmp_path):
    source = str(tmp_path / "requests")
    # The file with the later lines is written, and so read, first; a later line "ID" is a request.
    for lines in ([(3, "b"), (4, "ID")], [(1, "ID"), (2, "a")]):
        spark.createDataFrame(lines, "request_no long, account_id string").coalesce(1).write.mode("append").parquet(source)
    features = spark.createDataFrame([("a", *[1.0] * len(FEATURES))], ", ".join(["account_id string", *(f"{f} double" for f in FEATURES)]))
    out = score_request_stream(spark, source, features, ConstantScore(), str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(r.request_no for r in out.collect()) == [2, 3, 4]


def test_missing_venue_is_a_group(spark):
    counts = [("Trio", None, "Box", "1", 3), ("Trio", None, "Tier", "2", 5), ("Trio", None, None, "1", 1), ("Trio", None, "Tier", None, 1)]
    counts = spark.createDataFrame(counts, "package string, location string, section string, price_level string, n long")
    for bound in (1000, 1):  # within and beyond the size that is kept as a local table
        rows = {(r.section, r.price_level): r for r in fit_imputation_from_counts(counts, bound).lookup.collect()}
        assert (rows[None, "1"].imputed_section, rows[None, "1"].section_matched) == ("Box", True)
        assert rows["Tier", None].imputed_price_level == "2"
