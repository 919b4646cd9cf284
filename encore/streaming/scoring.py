"""Scoring request lines as they arrive.

The saved ensemble, scaler and the written feature table are loaded once, before the stream
starts, and stay fixed. Each micro-batch of request lines is joined to the feature table, scored
and written to a folder named after its batch id, replacing that folder if the batch is replayed
after a failure; together with the checkpointed source progress every line is written exactly
once.

Only the very first request line can be a header. Its line number is read before the stream
starts, so files may arrive in any order, and later 'ID' lines stay ordinary ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.scoring import request_features, submission
from encore.sources.tables import SCHEMAS


def request_stream(spark: SparkSession, source: str, files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    return (spark.readStream.format(fmt).schema(SCHEMAS["scoring_requests"])
            .option("maxFilesPerTrigger", files_per_trigger).load(source))


def start_request_scoring(stream: DataFrame, features: DataFrame, state, output: str, checkpoint: str,
                          first_request: int | None):
    """Start the query writing request_no, ID, Predicted under ``output/batch=<id>``.

    ``first_request`` is the smallest line number of the whole request list. Only that line can be a
    header, in whichever batch its file arrives.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        header = (F.col("request_no") == F.lit(first_request)) & (F.col("account_id") == "ID")
        lines = batch.where(~F.coalesce(header, F.lit(False)))
        rows = request_features(lines, features, header=False)
        scored = submission(state.score(rows, ["request_no", "account_id"]))
        scored.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def score_request_stream(spark: SparkSession, source: str, features: DataFrame, state, output: str,
                         checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
    """Score every request file now in ``source`` and return all written rows."""
    stream = request_stream(spark, source, files_per_trigger)
    first = spark.read.schema(stream.schema).parquet(source).agg(F.min("request_no")).first()[0]
    q = start_request_scoring(stream, features, state, output, checkpoint, first)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(f"{output}/batch=*")
