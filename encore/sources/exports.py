"""The project as a folder of CSV exports, read under the names that the exporting system uses.

`account.csv` is ISO-8859-1, `subscriptions.csv` and `train.csv` are UTF-8, each with a header whose names have
dots where the library has underscores. `test.csv` has no header: each line is a requested account.
Columns are found by name. A missing file or column stops the job and is named; other files in the folder,
such as tickets, concerts and zip codes, are not opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.csv import read_csv, read_lines
from encore.sources.storage import path_exists
from encore.sources.tables import SCHEMAS, SchemaMismatch

#: Table, file, encoding, and columns that the export does not have.
FILES = (
    ("accounts", "account.csv", "ISO-8859-1", ()),
    ("subscriptions", "subscriptions.csv", "UTF-8", ("recorded_at",)),
    ("subscription_labels", "train.csv", "UTF-8", ()),
)
REQUESTS = "test.csv"
#: The one column name that the exports write with an underscore.
UNDERSCORED = ("subscription_tier",)


def export_name(column: str) -> str:
    """A column's name in the header of an export."""
    return column if column in UNDERSCORED else column.replace("_", ".")


def _path(spark: SparkSession, folder: str, file: str) -> str:
    path = f"{folder.rstrip('/')}/{file}"
    if not path_exists(spark, path):
        raise SchemaMismatch(f"{file} not found in {folder}")
    return path


def load_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The project's tables under their usual names and columns, from the exports in `folder`."""
    tables = {}
    for name, file, encoding, absent in FILES:
        declared = [f for f in SCHEMAS[name].fields if f.name not in absent]
        written = T.StructType([T.StructField(export_name(f.name), f.dataType) for f in declared])
        rows = read_csv(spark, _path(spark, folder, file), written, encoding, null_tokens=False)
        tables[name] = rows.select(
            *[F.col(f"`{export_name(f.name)}`").alias(f.name) for f in declared],
            *[F.lit(None).cast(SCHEMAS[name][c].dataType).alias(c) for c in absent])
    tables["scoring_requests"] = read_lines(spark, _path(spark, folder, REQUESTS)).withColumnRenamed("line_no", "request_no")
    return tables
