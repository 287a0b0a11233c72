"""Splitting raw trip lines into fields and parsing field text into typed values.

All of it is plain Spark SQL, so it stays inside whole-stage code generation
and never raises on bad input: anything that does not parse becomes null.

Rules:

* a line is split on every comma; a field wrapped in double quotes stands for
  its inner text; an empty field is null;
* a time is ``yyyy-MM-dd HH:mm:ss`` (``T`` allowed for the space, optional
  fraction) read as UTC, whatever the session time zone;
* a double is a plain decimal number (no exponent, no spaces);
* an int is a whole number; a money amount has at most two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
WHOLE_TEXT = r"^[+-]?\d+$"
MONEY_TEXT = r"^[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})$"
BLANK_TEXT = r"^\s*$"
# A whole field wrapped in double quotes (no comma inside): keep its inner text.
QUOTED_FIELD = r'(^|,)"([^,]*)"(?=,|$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for a line with no characters or only white space."""
    line = _col(line)
    return line.isNull() | line.rlike(BLANK_TEXT)


def split_fields(line: Column | str) -> Column:
    """The comma-separated fields of a line, trailing empty fields kept, each
    field wrapped in double quotes replaced by its inner text.

    Unwrapping happens once per line (one regular expression over the line)
    so that reading a field afterwards is a plain array lookup, however many
    times the field is used.
    """
    return F.split(F.regexp_replace(_col(line), QUOTED_FIELD, "$1$2"), ",", -1)


def field_count(line: Column | str) -> Column:
    return F.size(split_fields(line))


def field_text(fields: Column, position: int) -> Column:
    """Zero-based field of ``split_fields`` as text; empty or missing is null."""
    return F.nullif(F.get(fields, position), F.lit(""))


def parse_time(text: Column) -> Column:
    """UTC timestamp from ``yyyy-MM-dd[ T]HH:mm:ss[.f]``; null otherwise."""
    iso = F.concat(F.regexp_replace(text, "T", " "), F.lit("Z"))
    return F.when(text.rlike(TIME_TEXT), iso.try_cast("timestamp"))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_TEXT), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    return F.when(text.rlike(MONEY_TEXT), text.try_cast("decimal(10,2)"))


PARSERS = {
    "string": lambda c: c,
    "timestamp": parse_time,
    "double": parse_double,
    "int": parse_int,
    "decimal(10,2)": parse_money,
}


def parse_as(text: Column, type_name: str) -> Column:
    """Parse field text into one of the supported types, cast to that type."""
    return PARSERS[type_name](text).cast(type_name)
