"""Column expressions for parsing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Some country-code TLDs register domains under a second-level suffix, such as co.uk or com.br.
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gob|gov|net|or|org)\.[a-z]{2}\z"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_hostname(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_registered_domain(hostname: Column) -> Column:
    """Extract the registered domain from a hostname."""
    has_second_level_suffix = hostname.rlike(_SECOND_LEVEL_SUFFIX_PATTERN)
    return when(has_second_level_suffix, substring_index(hostname, ".", -3)).otherwise(
        substring_index(hostname, ".", -2)
    )
