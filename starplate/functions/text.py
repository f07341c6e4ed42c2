"""Name normalisation and free-text tokenisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Spaces, tabs, line breaks and non-breaking spaces.
_BLANKS = "[ \\t\\r\\n\\u00a0]+"
_LETTER = r"[\p{L}\p{M}]"
_WORD = f"{_LETTER}++"


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, preserving accented letters and string length."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(text: Column | str) -> Column:
    """Normalise a name or address: uppercase ASCII letters, collapse whitespace and trim."""
    return trim(regexp_replace(ascii_upper(text), _BLANKS, " "))


def chain_name(name: Column | str) -> Column:
    """Normalise a trade name and strip any trailing store number, such as ``#123``."""
    return trim(regexp_replace(normalize_name(name), r"#[0-9]+\z", ""))


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase words (runs of letters), preserving order."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def word_bigrams(text: Column | str) -> Column:
    """Extract overlapping bigrams of ``words`` separated by a single space, preserving order."""
    return regexp_extract_all(
        lower(text), lit(f"(?<!{_LETTER})(?=({_WORD} {_WORD})){_WORD}"), 1
    )
