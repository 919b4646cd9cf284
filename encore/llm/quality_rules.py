"""Readable quality rules, learned from labelled documents as an ordered decision list.

Sequential covering: each rule is a conjunction of thresholds on document measures, grown one
condition at a time on one part of the labelled sample, pruned on the other part, and kept only
if it is precise there. What a rule covers leaves the sample before the next one is grown. The
list becomes one Spark conditional expression, so applying it is a plain projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.statistics import document_statistics, shares
from encore.llm.tables import read, saved

#: Documents below this many words, or with a larger share of repeated words, fail outright.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: The rules are learned from about this many labelled documents at most, chosen by a hash of doc_id.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.measure]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        measure = F.col(self.measure)
        return measure > self.threshold if self.above else measure <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(values)
    return rows


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, conditions: int) -> Rule:
    """Add the condition of the largest information gain until only bad documents are left."""
    rule: Rule = ()
    while len(rule) < conditions and (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best: tuple[float, Condition | None] = (1e-9, None)
        for measure, column in values.items():
            cuts = np.unique(np.quantile(column[rows], np.linspace(0.01, 0.99, 50)))
            cuts = np.unique(np.concatenate([cuts, np.quantile(column[rows & ~bad], [0.0, 0.01, 0.99, 1.0])]))
            order = np.sort(column[rows & bad]), np.sort(column[rows & ~bad])
            low_p, low_n = (np.searchsorted(x, cuts, side="right") for x in order)
            for above, ps, ns in ((False, low_p, low_n), (True, p - low_p, n - low_n)):
                gains = ps * (np.log2((ps + 1e-9) / (ps + ns + 1e-9)) - np.log2(p / (p + n)))
                at = int(np.argmax(gains))
                if ps[at] and gains[at] > best[0]:
                    best = float(gains[at]), Condition(measure, above, float(cuts[at]))
        if best[1] is None:
            break
        rule += (best[1],)
        rows = rows & best[1].holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7, min_precision: float = 0.95,
    min_covered: int = 3, max_rules: int = 16, max_conditions: int = 4,
) -> list[Rule]:
    """Rules that each pick out bad documents, in the order in which they were learned.

    A rule must have `min_precision` on the rows that pruned it and on all rows. With no bad
    or no good documents to learn from, the list is empty, which keeps everything.
    """
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < max_rules and (left & growing & bad).any() and (left & growing & ~bad).any():
        rule = _grow(values, bad, left & growing, max_conditions)

        def worth(cut: Rule) -> float:
            hit = _covered(cut, values, left & ~growing)
            good = (hit & ~bad).sum()
            return ((hit & bad).sum() - 3 * good) / (hit.sum() + 1)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        hit = _covered(rule, values, left)
        if not rule or hit.sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum() or worth(rule) < 0:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects the document, counted from 1, or 0 if none does."""
    out: Column | None = None
    for number, rule in enumerate(rules, 1):
        test = reduce(lambda a, b: a & b, [c.column() for c in rule])
        out = F.when(test, number) if out is None else out.when(test, number)
    return F.lit(0) if out is None else out.otherwise(0)


def fit_rules(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from documents whose `quality` is 0 or 1; rows without a label teach nothing."""
    names = list(shares())
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = measured.join(known, "doc_id").select("quality", *names).toPandas()
    values = {name: sample[name].to_numpy(dtype=float) for name in names}
    return learn_rules(values, sample["quality"].to_numpy() == 0)


def apply_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and the keep-or-reject decision of every document.

    Null and empty texts, and texts under 20 words, fail; so do texts of which over 30 percent of
    the words lie in repeated eight-word windows. The learned list decides on the others.
    """
    measured = saved(document_statistics(docs), "document-statistics").withColumns(shares())
    rules = fit_rules(measured, labels, sample_rows)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), verdict(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Counts, failures and learned verdict of every document at `location`."""
    return apply_rules(read(spark, location, "documents"), read(spark, location, "labels"))
