"""Subscription features maintained from a stream of subscription rows.

Each micro-batch is reduced to the additive partials of ``plans.incremental`` and written to a folder
named for its batch id, so a trigger costs as much as its own rows, however many came before. A batch
that is replayed after a stop replaces its folder, so a restart neither loses nor doubles rows. There
is no watermark: a row recorded years after its season is as welcome as any other.

Features depend on all partials, since modes and codes are global. They are built once the waiting
files are read, or on a schedule beside an unending stream, each time into a folder of their own that
readers find only when it is whole.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from encore.plans.incremental import history_from_partials, partials, summed
from encore.sources.storage import materialize
from encore.sources.tables import SCHEMAS


def subscription_stream(spark: SparkSession, source: str, files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Subscription rows arriving as files in ``source``, with the declared schema."""
    return (spark.readStream.format(fmt).schema(SCHEMAS["subscriptions"])
            .option("maxFilesPerTrigger", files_per_trigger).load(source))


def write_partials(batch: DataFrame, output: str, batch_id: int) -> None:
    partials(batch).write.mode("overwrite").parquet(f"{output}/partials/batch={batch_id}")


def start_partials(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start the query that adds each batch's partials to ``output``."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write_partials(batch, output, batch_id)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def build_features(spark: SparkSession, output: str) -> DataFrame:
    """History features of all rows read so far, written to ``output/features/<time>``; the latest is current."""
    read_so_far = materialize(summed(spark.read.parquet(f"{output}/partials").drop("batch")))
    path = f"{output}/features/{time.time_ns()}"
    history_from_partials(read_so_far).write.parquet(path)
    return spark.read.parquet(path)


def refresh_features(spark: SparkSession, source: str, output: str, checkpoint: str,
                     files_per_trigger: int = 1) -> DataFrame:
    """Process every file now in ``source`` (resuming from ``checkpoint``) and return the features."""
    q = start_partials(subscription_stream(spark, source, files_per_trigger), output, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return build_features(spark, output)
