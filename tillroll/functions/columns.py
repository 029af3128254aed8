"""Column-level operators used by the cleaning and modelling jobs.

Every function maps Columns to a Column built from Spark's own expressions, so it runs inside
whole-stage code generation. Reads of dirty text never raise: a value that does not parse gives
NULL, whatever the session's ANSI setting. Time parsing pins the zone to UTC, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.lookups import CHANNEL_NAMES, QUANTITY_WORDS, WEEKEND_DAYS

# Text that reads as a whole number, surrounding spaces allowed.
_NUMBER_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def alphanumeric(c: Column | str) -> Column:
    """Drop every character outside A-Z, a-z and 0-9."""
    return F.regexp_replace(_col(c), "[^A-Za-z0-9]", "")


def upper_code(c: Column | str) -> Column:
    return F.upper(_col(c))


def lower_code(c: Column | str) -> Column:
    """Trim spaces, then lower-case (Unicode aware)."""
    return F.lower(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """First letter upper case, the rest lower case: 'SATURDAY' -> 'Saturday'."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def quarter_label(quarter: Column | str, year: Column | str) -> Column:
    """'Q3-2025'; NULL when either part is NULL."""
    return F.concat(F.lit("Q"), _col(quarter).cast("string"), F.lit("-"), _col(year).cast("string"))


def week_label(week: Column | str, year: Column | str) -> Column:
    """'Week31-2025', not zero-padded; NULL when either part is NULL."""
    return F.concat(F.lit("Week"), _col(week).cast("string"), F.lit("-"), _col(year).cast("string"))


def to_int(c: Column | str) -> Column:
    """Whole-number text to INT; anything else (including '2.0') gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def to_decimal(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Number text to DECIMAL(precision, scale), rounding half up; failures give NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def strip_unit(c: Column | str, unit: str = "g") -> Column:
    """Remove every occurrence of `unit`, then read an integer: '250 g' -> 250, '2kg' -> NULL."""
    return to_int(F.regexp_replace(_col(c), unit, ""))


def decimal_comma(c: Column | str) -> Column:
    """Read a number written with a decimal comma as FLOAT: '12,5' -> 12.5; '12f' and other text give NULL."""
    number = F.regexp_replace(_col(c), ",", ".")
    return F.when(number.rlike(_NUMBER_TEXT), number.try_cast("float"))


def word_quantity(c: Column | str, words: Mapping[str, str] = QUANTITY_WORDS) -> Column:
    """Exact quantity words become digits ('Two' -> 2); other text is read as an integer."""
    c = _col(c)
    expr = c
    for word, digits in words.items():
        expr = F.when(c == F.lit(word), F.lit(digits)).otherwise(expr)
    return to_int(expr)


def strip_currency(c: Column | str) -> Column:
    """Remove '$' and read a decimal; thousands separators make the read fail."""
    return to_decimal(F.regexp_replace(_col(c), "[$]", ""), 18, 4)


def strip_percent(c: Column | str) -> Column:
    """Remove '%' and read a decimal percent: '21%' -> 21."""
    return to_decimal(F.regexp_replace(_col(c), "%", ""), 7, 4)


def numeric_part(c: Column | str) -> Column:
    """Keep only digits, '.' and '-', then read a decimal: 'Rs. 12' -> 0.12."""
    return to_decimal(F.regexp_replace(_col(c), r"[^0-9.\-]", ""), 18, 4)


def magnitude(c: Column | str) -> Column:
    return F.abs(_col(c))


def magnitude_or_zero(c: Column | str) -> Column:
    """Absolute value with NULL as 0, keeping the input type."""
    c = _col(c)
    return F.coalesce(F.abs(c), F.lit(0).cast("float"))


def recode(c: Column | str, mapping: Mapping[str, str] = CHANNEL_NAMES) -> Column:
    """Exact, case-sensitive value mapping; other values and NULL pass through."""
    c = _col(c)
    expr = c
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)).otherwise(expr)
    return expr


def membership_flag(c: Column | str, values: Sequence[str] = WEEKEND_DAYS) -> Column:
    """1 if the value is one of `values`, else 0 (NULL included)."""
    return F.when(_col(c).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def presence_flag(c: Column | str) -> Column:
    """1 if not NULL (empty text counts), else 0."""
    return _col(c).isNotNull().cast("int")


def as_date(c: Column | str, fmt: str) -> Column:
    """Strict date read under one pattern; impossible or other text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def as_utc_timestamp(c: Column | str, formats: Sequence[str]) -> Column:
    """Trim, then take the first pattern that parses, reading the wall time as UTC."""
    text = F.concat(F.trim(_col(c)), F.lit("+0000"))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f"{fmt}Z")) for fmt in formats])


def date_key(c: Column | str) -> Column:
    """Integer yyyyMMdd of a DATE."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c: Column | str) -> Column:
    """Full English month name of a DATE."""
    return F.date_format(_col(c), "MMMM")


def month_start(c: Column | str) -> Column:
    """First day of a DATE's month."""
    return F.trunc(_col(c), "month")


def utc_hour(c: Column | str) -> Column:
    """Hour 0-23 of a TIMESTAMP in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_hour_start(c: Column | str) -> Column:
    """Start of the UTC hour containing a TIMESTAMP."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day_start_micros(d: Column | str) -> Column:
    """Microseconds since the epoch at UTC midnight starting a DATE."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def normalised_currency(c: Column | str) -> Column:
    """Billing currency trimmed of spaces and upper-cased, as used for rate lookups and grouping."""
    return F.upper(F.trim(_col(c)))


def gross_amount(price: Column | str, quantity: Column | str) -> Column:
    return (_col(price) * _col(quantity)).try_cast("decimal(22,4)")


def discount_amount(gross: Column | str, pct: Column | str) -> Column:
    """gross x pct / 100, rounded up to a whole unit, as BIGINT."""
    return F.ceil(_col(gross) * _col(pct) * F.lit(0.01).cast("decimal(3,2)")).try_cast("bigint")


def net_amount(gross: Column | str, discount: Column | str, tax: Column | str) -> Column:
    """gross - discount + tax; NULL if any part is NULL."""
    return (_col(gross) - _col(discount) + _col(tax)).try_cast("decimal(22,4)")


def convert_amount(net: Column | str, rate: Column | str) -> Column:
    """net x rate, rounded up to a whole unit, as BIGINT."""
    return F.ceil(_col(net) * _col(rate)).try_cast("bigint")
