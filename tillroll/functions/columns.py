"""Column helpers: formatting, fallbacks and parsing used across reports.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.domain import CURRENCY_SIGN


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def falsy_default(c: str | Column, default) -> Column:
    """``c`` unless it is null or empty text, else ``default``."""
    c = col_or(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col_or(c), F.lit(""))


def half_up(c: str | Column) -> Column:
    """Round to a whole number with halves going up (toward +infinity)."""
    return F.floor(col_or(c).cast("double") + F.lit(0.5)).cast("double")


def money_text(c: str | Column) -> Column:
    """Money as text: currency sign, thousands commas, two decimals.

    Negative values put the minus sign before the currency sign.
    """
    c = col_or(c)
    body = F.format_number(F.abs(c), 2)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.lit(CURRENCY_SIGN), body))


def month_name(c: str | Column) -> Column:
    """English full month name of a date."""
    return F.date_format(col_or(c), "MMMM")


def month_name_of(year: str | Column, month: str | Column) -> Column:
    return month_name(F.make_date(col_or(year), col_or(month), F.lit(1)))


def short_month_label(c: str | Column) -> Column:
    """'Mon yyyy' label of a date, e.g. 'Sep 2025'."""
    return F.date_format(col_or(c), "MMM yyyy")


def contains_ci(haystack: str | Column, needle: str) -> Column:
    """Literal, case-insensitive containment (no wildcards)."""
    return F.instr(F.lower(col_or(haystack)), needle.lower()) > 0


def is_digits(c: str | Column) -> Column:
    return col_or(c).rlike(r"^[0-9]+$")


def public_id(url: str | Column) -> Column:
    """Public id of a stored image URL.

    The part after the path segment ``upload`` with a final file extension
    removed; the version folder is kept.  No ``upload`` segment gives null.
    """
    extracted = F.regexp_extract(col_or(url), r"/upload/(.+?)(\.[^/.]+)?$", 1)
    return F.when(extracted == "", F.lit(None).cast("string")).otherwise(extracted)


def joined_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by a blank, missing parts as ''."""
    return F.concat(empty_if_null(first), F.lit(" "), empty_if_null(last))


def customer_name(first: str | Column, last: str | Column, fallback: str) -> Column:
    """Trimmed full name, or ``fallback`` when nothing is left."""
    name = F.trim(joined_name(first, last))
    return F.when(name == "", F.lit(fallback)).otherwise(name)


GUEST_INFO_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("address", T.StringType()),
])


def is_json_object(c: str | Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Spark's parsers stop at the end of the first value and ignore what
    follows.  Text that follows cannot fit both into an array and into an
    object, so the text is parsed as a member of each.
    """
    c = col_or(c)
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), c, F.lit("}")))
    return F.coalesce(F.ltrim(c).startswith("{") & in_array.isNotNull() & in_object.isNotNull(), F.lit(False))


def parse_contact_json(c: str | Column) -> Column:
    """Guest contact JSON text as a struct; unreadable text gives all nulls."""
    whole = F.when(is_json_object(c), col_or(c))
    return F.from_json(whole, GUEST_INFO_SCHEMA, {"mode": "PERMISSIVE"})


def day_range_filter(c: str | Column, start=None, end=None) -> Column:
    """Whole-day range: on or after ``start`` midnight, before the day after ``end``."""
    c = col_or(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        cond = cond & (c < F.to_timestamp_ntz(F.date_add(F.lit(str(end)).cast("date"), 1)))
    return cond
