"""Column-to-column helpers shared by every job.

All of them are built from Spark SQL expressions, so they stay inside whole-stage code
generation; none of them needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text values that CRM exports use for "missing"; each is treated exactly like SQL NULL.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Each pattern ends with \z, as $ would also match before a final line break.
# A plain decimal number: optional sign, digits, optional point and fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A date and time written year-month-day hour:minute:second, four-digit year, other fields one
# or two digits, '-' and ':' separators and a single space.
YMD_HMS = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# A season such as 2013-2014: two integers joined by one dash.
SEASON = r"^([0-9]+)-([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """The text, or NULL when it is one of the export's null tokens."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def coerce_number(c: Column | str) -> Column:
    """Parse a plain decimal number as double; any other text, or NULL, gives NULL.

    The pattern guard keeps out text that a bare cast would also accept (``1d``, ``0x1p3``,
    ``NaN``, ``Infinity``, surrounding blanks).
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def number_or_zero(c: Column | str) -> Column:
    """coerce_number with NULL replaced by 0."""
    return F.coalesce(coerce_number(c), F.lit(0.0))


def parse_ymd_hms(c: Column | str) -> Column:
    """Timestamp (without zone) of text written ``yyyy-M-d H:m:s``; NULL for anything else.

    Impossible calendar values such as 30 February or second 60 give NULL rather than rolling over.
    """
    c = _col(c)
    parts = [F.regexp_extract(c, YMD_HMS, i).try_cast("int") for i in range(1, 7)]
    return F.when(c.rlike(YMD_HMS) & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))


def years_before(reference_year: int, year: Column | str) -> Column:
    """Whole calendar years from ``year`` to the reference year; negative for later years."""
    return (F.lit(reference_year) - _col(year)).cast("long")


def season_part(c: Column | str, index: int) -> Column:
    """Start (index 1) or end (index 2) year of a season; a malformed season stops the job."""
    c = _col(c)
    ok = c.isNotNull() & c.rlike(SEASON)
    message = F.concat(F.lit("malformed season: "), F.coalesce(c, F.lit("NULL")))
    return F.when(ok, F.regexp_extract(c, SEASON, index).cast("long")).otherwise(
        F.raise_error(message).cast("long")
    )


def yes_no_flag(c: Column | str) -> Column:
    """1 for exactly 'yes', 0 for exactly 'no', NULL for every other value."""
    c = _col(c)
    return F.when(c == "yes", F.lit(1)).when(c == "no", F.lit(0)).cast("long")


def clip(c: Column | str, lo: float = 1e-6, hi: float = 1 - 1e-6) -> Column:
    """Bound a double to [lo, hi]; NULL and NaN stay NULL instead of becoming a bound."""
    c = _col(c).cast("double")
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
        .when(c < lo, F.lit(lo))
        .when(c > hi, F.lit(hi))
        .otherwise(c)
    )
