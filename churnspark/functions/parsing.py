"""Parsers that convert string columns to typed values. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def missing_to_null(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date. Leading zeros are optional in the month and day."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, optionally negative. Exponents, decimal commas and whitespace are rejected."""
    return F.when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, such as '3.99e1', '+.5' or '5.'."""
    value = F.when(
        text.rlike(r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"),
        text.try_cast("double"),
    )
    return F.when(F.abs(value) < float("inf"), value)


def parse_label(text: Column) -> Column:
    """Parse a 32-bit integer, allowing the trailing '.0' found in spreadsheet exports."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0)?\z", 1).try_cast("int")


def parse_period_month(period_code: Column) -> Column:
    """Extract the month from a price index period, 'M01' to 'M12'. Annual and half-year codes return null."""
    return F.regexp_extract(period_code, r"\AM(0[1-9]|1[0-2])\z", 1).try_cast("int")
