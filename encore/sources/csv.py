"""CSV scans and sinks for CRM exports.

* Every text field is read as text; the export's null tokens become NULL afterwards (the CSV
  reader accepts only one null token), and nothing is trimmed.
* Quotes inside quoted fields are doubled (``escape='"'``); other encodings are named the way the
  JVM names them (``ISO-8859-1``, not ``latin1``).
* ``multiLine`` stays off unless asked for, so large files split across tasks.
* A headerless one-column file is read line by line; line numbers follow the file order of each
  split, computed without gathering the file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.ranking import rank_within
from encore.sources.tables import SchemaMismatch, normalize_nulls

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8", header: bool = True,
    multi_line: bool = False, null_tokens: bool = True,
) -> DataFrame:
    """Read a CSV export with a declared schema; the null tokens of text columns become NULL.

    With a header, columns are matched by name and returned in the declared order, whatever their
    order in the export. A missing column is an error, and so is a file whose header differs from
    that of the others; columns that are not declared are left out.
    """
    wanted = schema.names
    if header:
        found = spark.read.option("header", True).option("escape", '"').option("encoding", encoding).option(
            "multiLine", multi_line).option("ignoreLeadingWhiteSpace", False).csv(path).columns
        missing = [c for c in wanted if c not in found]
        if missing:
            raise SchemaMismatch(f"{path} lacks the columns {missing}; it has {found}")
        schema = T.StructType([schema[c] if c in wanted else T.StructField(c, T.StringType()) for c in found])
    df = (
        spark.read.option("header", header).option("escape", '"').option("encoding", encoding)
        .option("enforceSchema", not header)
        .option("multiLine", multi_line).option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
        .schema(schema).csv(path).select(*[F.col(f"`{c}`") for c in wanted])
    )
    return normalize_nulls(df) if null_tokens else df


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8", single_file: bool = False) -> None:
    """Write with a header line, doubled inner quotes, empty fields for NULL, replacing ``path``."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def read_lines(spark: SparkSession, path: str, column: str = "account_id") -> DataFrame:
    """line_no (1-based, in file order) and the line's text exactly as written."""
    raw = spark.read.text(path).select(
        F.col("value").alias(column), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_pos"),
    )
    ranked = rank_within(raw, ["_file", "_start", "_pos"], name="line_no")
    return ranked.select(F.col("line_no").cast("long"), column)


SUBMISSION_SCHEMA = T.StructType([T.StructField("ID", T.StringType()), T.StructField("Predicted", T.DoubleType())])


def write_submission(scored: DataFrame, path: str, ordered: bool = False) -> None:
    """Write ID,Predicted with a header, replacing earlier output; ``ordered`` gives one part in request order."""
    out = scored
    if ordered:
        out = out.repartition(1).sortWithinPartitions("request_no")
    (out.select("ID", "Predicted").write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SUBMISSION_SCHEMA, null_tokens=False)
