"""Fields of single CSV lines: comma separated, double-quoted where needed,
quotes doubled inside quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What follows a comma: a quoted field, which the line's end may cut off, or
#: plain text.  Possessive, so that long fields need no deep recursion.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELD = rf',(?:{_QUOTED}(?:"|$)[^,]*+|[^,]*+)'
_CLOSED = rf'^(?:,(?:{_QUOTED}"[^,]*+|[^",][^,]*+|(?=,|$)))*+$'


def csv_fields(line: Column) -> Column:
    """The line's fields as an array; a quote left open ends with the line."""
    def value(field: Column) -> Column:
        quoted = F.regexp_replace(field, rf'^,"((?:[^"]++|"")*+)(?:"|$)', "$1")
        return F.when(field.startswith(',"'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(
            F.substring(field, 2, 2**31 - 1))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 0), value)


def quotes_closed(line: Column) -> Column:
    """Whether every quoted field of the line ends on it."""
    return F.concat(F.lit(","), line).rlike(_CLOSED)
