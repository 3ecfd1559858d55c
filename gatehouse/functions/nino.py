"""Detect, mask and normalise National Insurance numbers (NINOs), which are personal identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    when,
)

from gatehouse.functions.text import ascii_upper

# Matches any NINO-like string. Deliberately looser than the field validation rule, and without word boundaries.
NINO_PATTERN = "[A-Za-z]{2}[0-9]{6}[A-Za-z]"
MASK_TOKEN = "<NINO>"

# Matches a NINO with space or hyphen separators. The default mask pattern does not match this format.
SEPARATED_NINO_PATTERN = "[A-Za-z]{2}(?:[ -][0-9]{2}){3}[ -][A-Za-z]"


def mask(text: Column, pattern: str = NINO_PATTERN, token: str = MASK_TOKEN) -> Column:
    """Replace every match of ``pattern`` with the literal string ``token``."""
    return regexp_replace(text, pattern, token.replace("\\", r"\\").replace("$", r"\$"))


def count_matches(text: Column, pattern: str = NINO_PATTERN) -> Column:
    """Count the matches that ``mask`` would replace. Return 0 for null input."""
    return when(text.isNull(), 0).otherwise(regexp_count(text, lit(pattern)))


def find_ninos(text: Column) -> Column:
    """Return an array of all substrings that ``mask`` would replace."""
    return regexp_extract_all(text, lit(NINO_PATTERN), 0)


def person_key(typed: Column) -> Column:
    """Normalise a NINO to upper case without whitespace, so a person's records match despite formatting differences."""
    return ascii_upper(regexp_replace(typed, r"[\x00-\x20]+", ""))
