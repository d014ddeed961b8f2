"""Column expressions for normalizing and validating names and email addresses."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

from tallylake.schemas import MAX_TEXT_LENGTH

# Maps accented Latin, Greek, Cyrillic and kana letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x00C0, 0x3100))
    if letter.isalpha() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def full_name() -> Column:
    """Join first and last name with a space, skipping nulls. Return '' if both are null."""
    return concat_ws(" ", "first_name", "last_name")


def is_too_long(text: Column) -> Column:
    """Check whether text exceeds the database column length, in code points. Never null."""
    return coalesce(length(text) > MAX_TEXT_LENGTH, lit(False))


def _is_ascii(text: Column) -> Column:
    return length(text) == octet_length(text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that Unicode homoglyphs stay distinct."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(_is_ascii(text), lower(text)).otherwise(translated)


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces from an email address and lowercase its ASCII letters."""
    return ascii_lower(trim(email))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip accents, in both composed and decomposed Unicode forms."""
    lowercased = lower(text)
    unaccented = translate(
        lowercased, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return when(_is_ascii(text), lowercased).otherwise(
        regexp_replace(unaccented, r"\p{M}", "")
    )
