"""Parse dates, booleans and URLs from raw string columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column

# Require a leading year, month and day. Spark's cast alone accepts partial dates like "2025-06".
_DATE_PREFIX_PATTERN = r"\A *(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}(?:[ T]|\z)"

# Accepted boolean strings (case-insensitive).
_BOOLEAN_PATTERN = r"(?i)\A(?:true|t|yes|y|1|false|f|no|n|0)\z"


def try_parse_date(text: ColumnOrName) -> Column:
    """Parse a string as a date, returning null if it is invalid.

    Year, month and day must be separated by dashes or slashes. Leading and trailing spaces are
    ignored, as is anything following a space or ``T`` after the day.
    """
    text = as_column(text).cast("string")
    return F.when(
        text.rlike(_DATE_PREFIX_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def is_invalid_date(text: ColumnOrName) -> Column:
    """Check whether a string is non-null but cannot be parsed as a date."""
    return as_column(text).isNotNull() & try_parse_date(text).isNull()


def is_boolean_string(text: ColumnOrName) -> Column:
    """Check whether a string is a valid boolean, without trimming whitespace."""
    return as_column(text).rlike(_BOOLEAN_PATTERN)


def parse_boolean_strict(name: str) -> Column:
    """Cast column ``name`` to boolean. Invalid values fail the job regardless of ANSI mode."""
    text = F.col(name).cast("string")
    parse_error = F.raise_error(F.concat(F.lit(f"{name} is not a boolean: "), text))
    return F.when(text.isNotNull(), F.coalesce(text.try_cast("boolean"), parse_error))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def strip_query_and_fragment(url: ColumnOrName) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def extract_query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first value of query parameter ``name``, undecoded, or null if missing or empty."""
    pattern = rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}(?:=([^&#]*)|(?![^&#]))"
    return empty_to_null(F.regexp_extract(url, pattern, 1))
