"""Column expressions for the loosely typed values the stored tables carry.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the application's own trimming of request fields
# (blank, tab, newline, carriage return, NUL, vertical tab).
APP_TRIM_CHARS = " \t\n\r\x00\x0b"

# Leading number patterns used when a request field carries text such as
# "4 nos" or "18%": white space, then an optional sign and digits with an
# optional fraction.
LEADING_DECIMAL = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))"
LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"

WIDE_DECIMAL = "decimal(38,18)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_upper(c: str | Column) -> Column:
    """Text compared ignoring case and outer blanks."""
    return F.upper(F.trim(col(c)))


def norm_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def app_trim(c: str | Column) -> Column:
    """Trim the characters the application strips from request fields."""
    return F.btrim(col(c), F.lit(APP_TRIM_CHARS))


def is_blank(c: str | Column) -> Column:
    """Null or only trim characters."""
    return F.coalesce(app_trim(c) == F.lit(""), F.lit(True))


def branch_or_unknown(c: str | Column) -> Column:
    """Branch name trimmed and upper-cased; null or empty becomes 'UNKNOWN'."""
    b = norm_upper(c)
    return F.when(b.isNull() | (b == ""), F.lit("UNKNOWN")).otherwise(b)


def iso_date(c: str | Column) -> Column:
    """A 'yyyy-MM-dd' text naming a real day, as a date; anything else is null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def month_of_text_date(c: str | Column) -> Column:
    """'yyyy-MM' of a valid 'yyyy-MM-dd' text, else null."""
    return F.when(iso_date(c).isNotNull(), F.substring(col(c), 1, 7))


def month_of(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(col(ts), "yyyy-MM")


def amount_or_null(c: str | Column) -> Column:
    """Money stored as text, read exactly and rounded half away from zero to 2 places.

    Non-numeric text gives null.  The wide intermediate scale keeps binary
    float tails such as '21084.160000001' exact before rounding.
    """
    return F.round(col(c).try_cast(WIDE_DECIMAL), 2).cast("decimal(18,2)")


def amount_or_zero(c: str | Column) -> Column:
    return F.coalesce(amount_or_null(c), F.lit(0).cast("decimal(18,2)"))


def strict(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, failing the job when ``raw`` is not null but could not be parsed.

    Explicit, so the failure does not depend on the session's ANSI setting.
    """
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not {what}: "), raw))).otherwise(parsed)


def amount_strict(c: str | Column) -> Column:
    """Like ``amount_or_null`` but a non-numeric, non-null text fails the job."""
    return strict(amount_or_null(c), col(c), "an amount").cast("decimal(18,2)")


def date_strict(c: str | Column) -> Column:
    """A date text read as a date; text that is not a date fails the job."""
    return strict(col(c).try_cast("date"), col(c), "a date").cast("date")


def leading_decimal(c: str | Column, default: float | None = 0) -> Column:
    """Leading decimal number of a text ('4 nos' -> 4, '18%' -> 18, 'x' -> default)."""
    text = F.regexp_extract(col(c), LEADING_DECIMAL, 1)
    parsed = F.when(text != "", text).try_cast(WIDE_DECIMAL)
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(WIDE_DECIMAL))


def leading_integer(c: str | Column, default: int | None = 0) -> Column:
    """Leading integer of a text ('7 pcs' -> 7, '4.5' -> 4, 'x' -> default)."""
    text = F.regexp_extract(col(c), LEADING_INTEGER, 1)
    parsed = F.when(text != "", text).try_cast("bigint")
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast("bigint"))


def money(c: Column) -> Column:
    """Round half away from zero to 2 places, as decimal(18,2); null where it is too large."""
    return F.round(c.try_cast(WIDE_DECIMAL), 2).try_cast("decimal(18,2)")


def average_price(value: Column, quantity: Column) -> Column:
    """``value / quantity`` rounded once, half away from zero, to 2 places; 0 without a quantity.

    Works in whole cents: a decimal quotient is already rounded before it
    could be rounded to cents.
    """
    cents = (F.coalesce(value, F.lit(0)) * 100).cast("decimal(36,0)")
    pieces = quantity.cast("decimal(20,0)")
    twice = F.when(pieces > 0, 2 * pieces)
    whole = F.call_function("div", 2 * F.abs(cents) + pieces, twice)
    signed = (F.signum(cents).cast("int") * whole).cast("decimal(20,0)")
    return F.coalesce(signed / 100, F.lit(0)).cast("decimal(18,2)")


def total(c: Column) -> Column:
    """Money result column type of the summary reports."""
    return c.cast("decimal(38,2)")


def dash_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit("-"))


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def day_month_year(ts: str | Column) -> Column:
    """Date as '05 Mar 2025'."""
    return F.date_format(col(ts), "dd MMM yyyy")


def date_time_text(ts: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(col(ts), "yyyy-MM-dd HH:mm:ss")


def collapse_spaces(c: str | Column) -> Column:
    """Every run of white space made one blank, then trimmed."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def upper_first(c: str | Column) -> Column:
    """First letter upper-cased, the rest kept."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))
