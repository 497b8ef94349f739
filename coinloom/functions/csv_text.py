"""Strict parsing of individual CSV lines whose schema is only known from their file's header.

Spark's CSV reader needs one schema for all files and silently repairs malformed lines, so uploads
that need line-level validation are parsed with these expressions instead. Fields are delimited by
commas and enclosed in double quotes, quotes are escaped by doubling, and nothing is trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_FIELD_AND_COMMA = r'((?:"[^"]*+"|[^,"]++)*+),'
_QUOTED_RUN = r'"([^"]*+)"(?=("?))'

_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i:true|false)",
}


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Return true if the line ends inside a quoted field."""
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(as_column(line), F.lit('"'))
    )
    return quote_count % 2 == 1


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted field values. An unclosed quote runs to the end of the line."""
    line = as_column(line)
    terminator = F.when(has_unclosed_quote(line), '",').otherwise(",")
    raw_fields = F.regexp_extract_all(
        F.concat(line, terminator), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    # An escaped (doubled) quote is parsed as the boundary between two adjacent quoted segments.
    unquoted = F.regexp_replace(field, _QUOTED_RUN, "$1$2")
    return F.when(field.contains('"'), unquoted).otherwise(field)


def matches_type_format(text: ColumnOrName, data_type: str) -> Column:
    """Return true if the text matches the SQL type's format. The value range is not checked."""
    return as_column(text).rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Strictly parse the text as the given SQL type, returning null for invalid values."""
    text = as_column(text)
    if data_type == "string":
        return text
    return F.when(matches_type_format(text, data_type), text.try_cast(data_type))
