"""URL parsing with string functions, so that malformed URLs never fail a job."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    try_url_decode,
    when,
)

_WWW_PATTERN = r"(?:[Ww]{3}\.)?"
_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def strip_query_and_fragment(url: Column | str) -> Column:
    """Truncate the URL before its first ``?`` or ``#``."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def normalize_host(host: Column | str) -> Column:
    """Strip the port and one leading ``www.``, and lowercase ASCII letters; null if empty."""
    return _extract_lowercase(host, rf"\A{_WWW_PATTERN}([^:]*)")


def url_host(url: Column | str) -> Column:
    """Extract the normalized host after the first ``://``, or null if there is none."""
    return _extract_lowercase(url, f"://{_WWW_PATTERN}([^/?#:]*)")


def _extract_lowercase(text: Column | str, pattern: str) -> Column:
    """Extract group 1 and lowercase only A-Z, using ``lower`` as a fast path for ASCII input."""
    extracted = regexp_extract(text, pattern, 1)
    ascii_lowercased = translate(
        extracted, string.ascii_uppercase, string.ascii_lowercase
    )
    is_ascii = octet_length(text) == length(text)
    return nullif(when(is_ascii, lower(extracted)).otherwise(ascii_lowercased), lit(""))


def site_section(url: Column | str) -> Column:
    """Extract the host and the first path directory, if any; empty string if there is no host."""
    return regexp_extract(url, "://([^/?#]*(?:/[^/?#]*/)?)", 1)


def url_query(url: Column | str) -> Column:
    """Extract the query string between the first ``?`` and the fragment; empty if there is none."""
    return regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1)


def url_parameter(query: Column | str, name: str) -> Column:
    """Return the undecoded value of the first ``name=value`` pair in a query string, or null."""
    pattern = rf"(?:\A|&){re.escape(name)}=([^&]*)"
    return get(regexp_extract_all(query, lit(pattern), 1), 0)


def percent_decode(value: Column) -> Column:
    """Decode ``+`` and percent escapes once. Values with invalid escapes or UTF-8 are unchanged.

    The decoder substitutes the replacement character for invalid UTF-8 instead of failing, so
    validation decodes a copy in which existing replacement characters are masked.
    """
    masked = regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    is_valid = ~value.rlike(_INVALID_ESCAPE_PATTERN) & ~try_url_decode(masked).contains(
        _REPLACEMENT_CHAR
    )
    return when(is_valid, try_url_decode(value)).otherwise(value)
