"""Parse dirty strings into typed values. Invalid input returns null instead of raising, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reviewloom.schemas import DOUBLE, INT, LONG

# Spark's cast alone is too permissive: it also accepts 'NaN', 'inf', '1d' and hexadecimal floats.
DECIMAL_NUMERAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Unicode whitespace and the four ASCII separator control characters, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "unknown"


def blank_to_null(text: Column) -> Column:
    """Trim spaces and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_category(text: Column, default: str = UNKNOWN) -> Column:
    """Trim and lowercase a free-text category, falling back to `default` if it is null or blank."""
    return F.coalesce(F.lower(blank_to_null(text)), F.lit(default))


def to_single_line(text: Column) -> Column:
    """Replace each tab, CR and LF with a space so the value cannot break a TSV record."""
    for separator in "\t\r\n":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return text


def sanitize_text(text: Column) -> Column:
    """Sanitize a value for loading: flatten to one line, trim whitespace and replace null with an empty string."""
    return F.coalesce(F.btrim(to_single_line(text), F.lit(WHITE_SPACE)), F.lit(""))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def lenient_double(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, decimal point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMERAL) & (F.abs(number) < math.inf), number)


def lenient_int(text: Column) -> Column:
    """Parse an int, truncating toward zero ('4.0' and '4.9' both give 4). Return null on 32-bit overflow."""
    # Fast path: nearly all ratings, flags and votes look like '4' or '1.0', which the cast validates without the regex.
    byte_length = F.octet_length(text)
    is_short = (byte_length == 1) | (
        (byte_length == 3) & text.endswith(".0") & (text > " ")
    )
    return F.when(
        is_short | text.rlike(DECIMAL_NUMERAL), text.try_cast("double").try_cast("int")
    )


def lenient_long(text: Column) -> Column:
    """Parse a long, truncating toward zero. Return null on 64-bit overflow. Large ids keep full precision."""
    number = text.try_cast("double")
    magnitude = F.abs(number)
    exact_long = text.try_cast("decimal(38,18)").try_cast("long")
    truncated = F.when(magnitude < 2.0**53, number.try_cast("long")).when(
        magnitude < 2.0**64, exact_long
    )
    return F.when(text.rlike(DECIMAL_NUMERAL), truncated)


def try_parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a numeric string as an int, long or double, depending on `data_type`."""
    return {INT: lenient_int, LONG: lenient_long, DOUBLE: lenient_double}[data_type](
        text
    )


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))
