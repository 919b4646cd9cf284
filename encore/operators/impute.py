"""Imputation of the categorical subscription columns, and their code vocabularies.

The order of the steps is fixed and each depends on the previous one:

1. package and location: NULL becomes the column's mode over all rows;
2. section: NULL becomes the mode of its (price_level, location) group; a group whose
   sections are all NULL gives NULL (no fallback), and only a row whose price_level is NULL,
   which belongs to no group, falls back to the global section mode;
3. price_level: NULL becomes the mode of its (imputed section, location) group, same rule;
4. codes: imputed packages and sections are numbered 0, 1, ... in code-point order, with a
   still-NULL section numbered after every value.

Every statistic above is a function of the four raw category values alone. So instead of
re-reading the (very large) row table once per step, the fit makes one pass that counts rows per
distinct (package, location, section, price_level) combination -- with map-side partial
aggregation, so skewed values collapse before the shuffle -- and runs all four steps on that
small count table. The result is a lookup from raw combination to imputed values and codes,
joined to the rows once.

The same steps apply saved statistics to rows that came later: a value that is present always
stays, a group never seen takes the column's mode over all rows, and a package or section that has
no code takes the first number after all known codes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from encore.operators.modes import weighted_mode
from encore.sources.storage import materialize

CATEGORY_COLUMNS = ("package", "location", "section", "price_level")
ENCODED_COLUMNS = ("package", "section")
STATISTICS = ("global_modes", "section_modes", "price_modes", "vocabulary")


def category_counts(subs: DataFrame) -> DataFrame:
    """Rows per distinct raw (package, location, section, price_level), NULLs included."""
    return subs.groupBy(*CATEGORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def settled(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """The computed rows of `df`, and their number, so that later steps do not compute them again.

    Up to `max_rows` rows become a literal table, which joins without a shuffle; more are written
    in the shared folder. Only where the rows are held differs, never what is computed from them.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows:
        return df.sparkSession.createDataFrame(head, df.schema).coalesce(1), head.num_rows
    written = materialize(df)
    return written, written.count()


def global_modes_from_counts(counts: DataFrame) -> DataFrame:
    """column_name, mode_value, mode_row_count for each column, from a weighted count table."""
    values = counts.select("n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])))
    found = weighted_mode(values, ["column_name"], "value", "n", "mode_value", "mode_row_count")
    names = counts.sparkSession.createDataFrame([(c,) for c in CATEGORY_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", "mode_value", F.coalesce("mode_row_count", F.lit(0)).cast("long").alias("mode_row_count")
    )


def _group_modes(rows: DataFrame, keys: list[str], value: str, out_keys: list[str], mode_name: str) -> DataFrame:
    """Per group of ``keys``: row_count and the weighted mode of ``value`` (NULL if none)."""
    counted = rows.groupBy(*keys, value).agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("n")).alias("neg_count"), F.col(value).alias("value"))))
    groups = counted.groupBy(*keys).agg(F.sum("n").cast("long").alias("row_count"), best.alias("best"))
    return groups.select(*[F.col(k).alias(o) for k, o in zip(keys, out_keys)], "row_count",
                         F.col("best.value").alias(mode_name))


def _fill_from_groups(rows: DataFrame, modes: DataFrame, keys: dict[str, str], column: str, mode_name: str,
                      default: Column, matched: str) -> DataFrame:
    """`rows` with imputed_<column> and whether their group, by row column and group column, is known."""
    side = modes.select(*[F.col(g).alias(f"_{g}") for g in keys.values()], F.col(mode_name).alias("_mode"),
                        F.lit(True).alias("_known"))
    first, second = [(F.col(r), F.col(f"_{g}")) for r, g in keys.items()]
    joined = rows.join(side, (first[0] == first[1]) & second[0].eqNullSafe(second[1]), "left")
    return joined.select(
        *rows.columns, F.coalesce("_known", F.lit(False)).alias(matched),
        F.when(F.col(column).isNotNull(), F.col(column)).when(F.col("_known"), F.col("_mode")).otherwise(default)
        .alias(f"imputed_{column}"),
    )


def _fill_overall(rows: DataFrame, overall: dict[str, str | None]) -> DataFrame:
    """`rows` with the imputed package and location."""
    return rows.select("*", *[F.coalesce(F.col(c), F.lit(overall[c]).cast("string")).alias(f"imputed_{c}")
                              for c in ("package", "location")])


def _fill_section(rows: DataFrame, section_modes: DataFrame, overall: dict[str, str | None]) -> DataFrame:
    keys = {"price_level": "price_level", "imputed_location": "location"}
    default = F.lit(overall["section"]).cast("string")
    return _fill_from_groups(rows, section_modes, keys, "section", "section_mode", default, "section_matched")


def _fill_price(rows: DataFrame, price_modes: DataFrame, overall: dict[str, str | None]) -> DataFrame:
    keys = {"imputed_section": "section", "imputed_location": "location"}
    default = F.lit(overall["price_level"]).cast("string")
    return _fill_from_groups(rows, price_modes, keys, "price_level", "price_mode", default, "price_matched")


def _with_codes(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The lookup table: raw values, imputed values and codes."""
    sizes = {r.column_name: r.n for r in vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c in ENCODED_COLUMNS:
        side = vocabulary.filter(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        rows = rows.join(side, F.col(f"imputed_{c}").eqNullSafe(F.col("_value")), "left").select(
            *rows.columns, F.coalesce("_code", F.lit(sizes.get(c, 0))).cast("long").alias(f"{c}_code"))
    return rows.select(*CATEGORY_COLUMNS, *[f"imputed_{c}" for c in CATEGORY_COLUMNS], "section_matched",
                       *[f"{c}_code" for c in ENCODED_COLUMNS])


def _vocabulary(rows: DataFrame) -> DataFrame:
    """Distinct imputed packages and sections numbered from 0 in code-point order, NULL after every value."""
    values = rows.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"imputed_{c}").alias("value")) for c in ENCODED_COLUMNS]))).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("long").alias("code"))


def _overall(global_modes: DataFrame) -> dict[str, str | None]:
    """The mode over all rows of each of the four columns."""
    return {r.column_name: r.mode_value for r in global_modes.collect()}


@dataclass
class ImputationModel:
    """Fitted imputation statistics and code vocabularies.

    global_modes:  column_name, mode_value, mode_row_count
    section_modes: price_level, location, row_count, section_mode
    price_modes:   section, location, row_count, price_mode
    vocabulary:    column_name, value, code
    lookup:        raw package, location, section, price_level -> imputed values, codes, for the
                   combinations of the rows it was fitted on; None in a model meant for any rows
    """

    global_modes: DataFrame
    section_modes: DataFrame
    price_modes: DataFrame
    vocabulary: DataFrame
    lookup: DataFrame | None = None
    lookup_rows: int | None = None
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    def transform(self, subs: DataFrame) -> DataFrame:
        """Add imputed_<c> for the four category columns, section_matched and the two codes.

        ``subs`` must already have its null tokens replaced by NULL. A freshly fitted model takes
        the rows it was fitted on; use ``for_any_rows`` to apply it to others.
        """
        lookup, rows = self.lookup, self.lookup_rows
        if lookup is None:
            lookup, rows = self.lookup_for(subs.select(*CATEGORY_COLUMNS).distinct())
        return lookup_join(subs, lookup, list(CATEGORY_COLUMNS), "left", null_safe=True,
                           max_rows=self.max_broadcast_rows, known_rows=rows)

    def lookup_for(self, combinations: DataFrame) -> tuple[DataFrame, int]:
        """Imputed values and codes of distinct raw combinations, seen at fit time or not."""
        overall = _overall(self.global_modes)
        rows = _fill_overall(settled(combinations, self.max_broadcast_rows)[0], overall)
        rows = _fill_price(_fill_section(rows, self.section_modes, overall), self.price_modes, overall)
        return settled(_with_codes(rows, self.vocabulary), self.max_broadcast_rows)

    def for_any_rows(self) -> "ImputationModel":
        """The same statistics, applied to whatever combinations the given rows hold."""
        return replace(self, lookup=None, lookup_rows=None)

    def save(self, path: str) -> None:
        for name in STATISTICS:
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImputationModel":
        return cls(**{n: spark.read.parquet(f"{path}/{n}") for n in STATISTICS})

    def codes(self, column_name: str) -> DataFrame:
        """value, code of one encoded column."""
        return self.vocabulary.filter(F.col("column_name") == column_name).select("value", "code")


def fit_imputation(subs: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> ImputationModel:
    """Fit all imputation statistics and vocabularies from null-normalised subscription rows."""
    return fit_imputation_from_counts(category_counts(subs), max_broadcast_rows)


def fit_imputation_from_counts(counts: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> ImputationModel:
    """Fit from a table of (package, location, section, price_level, n) row counts."""
    def keep(df: DataFrame) -> DataFrame:
        return settled(df, max_broadcast_rows)[0]

    counts = keep(counts)
    global_modes = keep(global_modes_from_counts(counts))
    overall = _overall(global_modes)
    filled = _fill_overall(counts, overall)
    section_modes = keep(_group_modes(filled.filter(F.col("price_level").isNotNull()), ["price_level", "imputed_location"],
                                      "section", ["price_level", "location"], "section_mode"))
    filled = keep(_fill_section(filled, section_modes, overall))
    price_modes = keep(_group_modes(filled.filter(F.col("imputed_section").isNotNull()), ["imputed_section", "imputed_location"],
                                    "price_level", ["section", "location"], "price_mode"))
    vocabulary = keep(_vocabulary(filled))
    lookup, rows = settled(_with_codes(_fill_price(filled, price_modes, overall), vocabulary), max_broadcast_rows)
    return ImputationModel(global_modes, section_modes, price_modes, vocabulary, lookup, rows, max_broadcast_rows)
