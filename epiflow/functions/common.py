"""Column expressions shared by the metric queries and the service jobs.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Laboratory test code of the EVD PCR assay; every laboratory metric is
# restricted to it, compared exactly (a padded code is another code).
EVD_TEST_CODE = "86518-8"

# Label for a place that no report names.
NOT_RECORDED = "Not recorded"

# White space as JavaScript's String.prototype.trim() removes it: the
# WhiteSpace and LineTerminator characters of ECMAScript.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029"
    "\\u202F\\u205F\\u3000\\uFEFF]"
)

ISO_DATE = "yyyy-MM-dd"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_MILLIS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """null when the value is null or exactly '' (no trimming)."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def first_present(*cols: str | Column) -> Column:
    """First value that is neither null nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def has_text(c: str | Column) -> Column:
    """True when the value still has characters after removing outer U+0020
    spaces only; tabs and other white space count as content."""
    return F.coalesce(F.trim(col(c)) != F.lit(""), F.lit(False))


def trim_unicode(c: str | Column) -> Column:
    """Remove outer white space, Unicode spaces, tabs and line breaks included."""
    return F.regexp_replace(col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def normalise_email(c: str | Column) -> Column:
    """Outer white space removed, lower-cased; null stays null."""
    return F.lower(trim_unicode(c))


def event_time(*cols: str | Column) -> Column:
    """Best available event instant: first non-null of the given timestamp and
    date columns, a date read as 00:00 UTC."""
    return F.coalesce(*[col(c).cast("timestamp") for c in cols])


def date_text(c: str | Column) -> Column:
    return F.date_format(col(c), ISO_DATE)


def utc_seconds_text(c: str | Column) -> Column:
    return F.date_format(col(c), ISO_SECONDS)


def utc_millis_text(c: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.mmmZ' in UTC, milliseconds truncated."""
    return F.date_format(col(c), ISO_MILLIS_Z)


def sum0(c: str | Column) -> Column:
    """Sum that skips nulls and is 0 when nothing is summed (bigint)."""
    return F.coalesce(F.sum(col(c)).cast("bigint"), F.lit(0).cast("bigint"))


def iso_week_saturday(year: str | Column, week: str | Column) -> Column:
    """Saturday of ISO week ``week`` of ISO year ``year``: the Monday of the
    week holding 4 January, plus (week - 1) x 7 + 5 days.  No range check, so
    week 53 of a 52-week year rolls into the next year."""
    jan4 = F.make_date(col(year), F.lit(1), F.lit(4))
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7
    monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    return F.date_add(monday, (col(week) - 1) * 7 + 5)


def in_last_24h(event: Column, anchor: Column) -> Column:
    """Open start, closed end: anchor - 24 h < event <= anchor."""
    return (event > anchor - F.expr("INTERVAL 24 HOURS")) & (event <= anchor)


def containing(search: str) -> str:
    """The LIKE pattern for text that contains ``search``: % and _ stay
    wildcards, a backslash stands for itself."""
    return "%" + search.replace("\\", "\\\\") + "%"
