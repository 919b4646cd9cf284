"""From raw documents to tokens: rules, near-duplicates, repeated passages, mixture, encoding.

Each stage is a function of (spark, docs, location) that returns a DataFrame; `location` is the
folder of the corpus tables. `run` writes each result as Parquet under the shared checkpoint folder
and gives the next stage what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import digest
from encore.llm.mixture import mix_sources
from encore.llm.near_duplicates import near_duplicates
from encore.llm.quality_rules import apply_rules
from encore.llm.repeated_passages import remove_repeats
from encore.llm.tables import read, saved

#: Documents with this many percent of common shingles or more count as copies.
COPY_PERCENT = 80


def _kept(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of `docs` whose `doc_id` is marked as kept."""
    return docs.join(decided.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def reject_poor_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the learned quality rules."""
    return _kept(docs, apply_rules(docs, read(spark, location, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _kept(docs, near_duplicates(docs, percent=COPY_PERCENT))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    cut = remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def meet_target_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents of the target mixture, each used once."""
    return mix_sources(docs, passes=1).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return digest(docs)


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixture", meet_target_weights),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents at `location`; returns the last one's result."""
    docs = read(spark, location, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, location), f"pipeline-{name.replace(' ', '-')}")
    return docs
