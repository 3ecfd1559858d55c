"""Normalise whitespace, letter case and codes. The normalisation functions preserve nulls."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_replace, translate, trim, when

from gatehouse.functions.binding import bind_once

# The lookbehind ensures each whitespace run is tried only once, which keeps matching linear in the input length.
_TRIM_PATTERN = r"\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]++\z"
_SEPARATOR_PATTERN = r"\s{2,}|[\t\n\r]"
# Used as a prefix so the regex engine can skip non-whitespace characters without trying every alternative.
_WHITESPACE_LOOKAHEAD = r"(?=[\x00-\x20])"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to match the entire string. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def clean(text: Column) -> Column:
    """Trim a string and replace tabs, line breaks and whitespace runs with a single space."""
    return trim(
        regexp_replace(
            text,
            f"{_WHITESPACE_LOOKAHEAD}(?:{_TRIM_PATTERN}|{_SEPARATOR_PATTERN})",
            " ",
        )
    )


def compact(text: Column) -> Column:
    """Clean a string and remove all spaces, so a user-entered identifier can be used as a join key."""
    return regexp_replace(
        text, f"{_WHITESPACE_LOOKAHEAD}(?:{_TRIM_PATTERN}|{_SEPARATOR_PATTERN}| )", ""
    )


def country_code(text: Column) -> Column:
    """Remove whitespace and one subdivision suffix (``GB-ENG`` becomes ``GB``), and map "other" to null."""
    country = regexp_replace(compact(text), r"-[A-Za-z]+\z", "")
    return bind_once(
        country, lambda code: when(~code.rlike(anchor_pattern("(?i)other")), code)
    )


def sort_code(text: Column) -> Column:
    """Format a bank sort code as hyphen-separated pairs, replacing any existing separators."""
    stripped = regexp_replace(clean(text), "[ _-]", "")
    return regexp_replace(stripped, "(?s)(..)(?=.)", "$1-")


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lower case, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to upper case, leaving other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def concat_message(*parts: Column | str) -> Column:
    """Concatenate string literals and columns into a message, treating nulls as empty strings."""
    return concat_ws(
        "",
        *(
            lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ),
    )
