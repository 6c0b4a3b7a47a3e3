"""Text expressions: white space, line ends, file names, number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space (``trim`` only removes spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """NULL, empty or only white space."""
    return c.isNull() | (strip(c) == "")


def without_line_end(c: Column) -> Column:
    """A landed line without the carriage return of a CRLF line end."""
    return F.regexp_replace(c, "\r$", "")


def base_name(path: Column) -> Column:
    """Text after the last '/' of an object path."""
    return F.substring_index(path, "/", -1)


def plain_decimal(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
