"""Column expressions shared by the models and the queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Trim surrounding spaces and lowercase."""
    return F.lower(F.trim(col(c)))


def present_text(c: Column | str) -> Column:
    """True when the value is neither NULL nor blank."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def plain_number_text(c: Column | str) -> Column:
    """Decimal digits without trailing fractional zeros or point.

    A decimal(18,4) renders with four fractional digits ('25.5000'); the
    zeros and then a bare point are stripped ('25.5', '20', '0').  Integer
    columns are rendered as they are.
    """
    c = col(c)
    text = c.cast("string")
    stripped = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.when(F.instr(text, ".") > 0, stripped).otherwise(text)


def hash_key(c: Column | str) -> Column:
    """Surrogate key: lowercase hex md5 of the value's text."""
    return F.md5(col(c).cast("string"))


def composite_hash_key(*fields: Column, sep: str = "|") -> Column:
    """md5 of the fields joined by ``sep``; a NULL field is an empty field."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields]))


def timestamp_text(c: Column | str) -> Column:
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


# Payment labels by code, and the spelled-out forms some feeds carry.
PAYMENT_LABELS = (
    (("1", "credit card"), "card"),
    (("2", "cash"), "cash"),
    (("3", "no charge"), "no_charge"),
    (("4", "dispute"), "dispute"),
    (("5", "unknown"), "unknown"),
    (("6", "voided trip"), "voided_trip"),
)


def payment_label(code: Column | str, numeric: bool = True) -> Column:
    """Decode a payment code to its label.

    NULL is 'unknown'; anything unlisted, 0 included, is 'other'.  A numeric
    code (the raw layer's decimal) is matched by value, which is the same as
    matching its text without trailing fractional zeros: 1.0 is a card
    payment.  A text code (``numeric=False``) is trimmed and lowercased and
    may also be spelled out ('credit card').
    """
    code = col(code)
    expr = F.when(code.isNull(), F.lit("unknown"))
    if numeric:
        for spellings, label in PAYMENT_LABELS:
            expr = expr.when(code == F.lit(int(spellings[0])), F.lit(label))
    else:
        text = normalize_text(plain_number_text(code))
        for spellings, label in PAYMENT_LABELS:
            expr = expr.when(text.isin(*spellings), F.lit(label))
    return expr.otherwise(F.lit("other"))


def vendor_text(vendor_id: Column | str) -> Column:
    """Vendor id in decimal digits, or 'unknown' when missing."""
    return F.coalesce(col(vendor_id).cast("string"), F.lit("unknown"))


def date_int_key(d: Column | str) -> Column:
    """A date (or timestamp) as the integer yyyymmdd."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def month_int_key(ts: Column | str) -> Column:
    """Year and month of a timestamp as the integer yyyymm."""
    ts = col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def weekday_number(ts: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(col(ts)) - 1).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """Full English day name, such as 'Sunday'."""
    return F.date_format(col(ts), "EEEE")


# Time-of-day bands by pickup hour (inclusive bounds); other hours are night.
TIME_BANDS = ((0, 5, "madrugada"), (6, 11, "manana"), (12, 17, "tarde"))
NIGHT_BAND = "noche"


def time_band(ts: Column | str) -> Column:
    hour = F.hour(col(ts))
    expr = None
    for lo, hi, label in TIME_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(NIGHT_BAND))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Exact minutes from start to end, fractions of seconds included."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros.cast("double") / F.lit(60000000.0)


def in_calendar_year(ts: Column | str, year: int) -> Column:
    """ts within [year-01-01, year+1-01-01): a range that reaches the scan."""
    ts = col(ts)
    return (ts >= F.to_timestamp_ntz(F.lit(f"{year:04d}-01-01 00:00:00"))) & (
        ts < F.to_timestamp_ntz(F.lit(f"{year + 1:04d}-01-01 00:00:00"))
    )


def round_2dp(c: Column | str) -> Column:
    """Round half away from zero to two decimals, done in decimal arithmetic.

    Doubles are first written as decimals with ten fractional digits, so a
    double such as 1.005 rounds the way its printed value suggests.
    """
    c = col(c)
    return F.round(c.cast("decimal(28,10)"), 2).cast("decimal(38,2)")


def round_decimal_2dp(c: Column | str) -> Column:
    """Round an exact decimal half away from zero to two decimals."""
    return F.round(col(c), 2).cast("decimal(38,2)")
