"""Parse delimited text with a per-row delimiter, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column

_QUOTE = '"'

# Matches a field and its trailing delimiter (%1$s). Possessive quantifiers keep matching linear.
_FIELD_PATTERN = '((?:[^"%1$s]++|"[^"]*+"|")*+)[%1$s]'


def detect_delimiter(header: ColumnOrName) -> Column:
    """Return the first comma, semicolon, tab or pipe in the header, defaulting to a comma."""
    return F.coalesce(F.regexp_substr(header, F.lit("[,;\t|]")), F.lit(","))


def split_fields(line: ColumnOrName, delimiter: ColumnOrName) -> Column:
    """Split a line into fields, ignoring delimiters inside double quotes."""
    line = as_column(line)
    quoted = F.regexp_extract_all(
        F.concat(line, delimiter), F.format_string(_FIELD_PATTERN, delimiter)
    )
    unquoted = F.split(line, F.concat(F.lit("\\"), delimiter))
    return F.when(line.contains(_QUOTE), F.transform(quoted, _unquote)).otherwise(
        unquoted
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith(_QUOTE) & field.endswith(_QUOTE) & (field != _QUOTE)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        is_quoted, F.replace(inner, F.lit(_QUOTE * 2), F.lit(_QUOTE))
    ).otherwise(field)


def has_unclosed_quote(line: ColumnOrName) -> Column:
    """Check whether a line contains an odd number of double quotes."""
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(_QUOTE)))
    return n_quotes.bitwiseAND(1) == 1
