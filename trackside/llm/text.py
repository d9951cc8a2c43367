"""Text helpers shared by the operators: exact ASCII lower-casing, word splitting, row identity."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything that is neither a letter, a digit nor outside ASCII separates words (after lower-casing).
WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case. Null becomes an empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for a null or empty text."""
    return F.array_remove(F.split(ascii_lower(text), WORD_GAPS), "")


def row_hash(*columns: str) -> Column:
    """Tells rows apart that share an id but differ in content; equal rows stay equal."""
    return F.xxhash64(*columns)


def replace_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Set result columns; a column of the input with the same name gives way."""
    return df.withColumns(columns)
