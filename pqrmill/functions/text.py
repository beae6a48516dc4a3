"""Trimming, splitting, strict number parsing and label cleaning for text columns."""

import functools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_CHARS = " \t"
# Separators and markers in topology lines that do not count as tokens.
PUNCTUATION = (";", "#", ":", "...")
# Casts alone would also accept text such as `nan`, `1.5d` or `0x1p3`.
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Trim spaces and tabs from both ends, using Spark's much faster `trim` if there are no tabs."""
    return F.when(text.contains("\t"), F.btrim(text, F.lit(BLANK_CHARS))).otherwise(
        F.trim(text)
    )


def as_text(text: Column) -> Column:
    """Return the text unchanged (the identity parser for string fields)."""
    return text


def as_integer(text: Column) -> Column:
    """Parse an optionally signed integer of up to 18 digits; return null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def as_decimal(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; return null if invalid."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def split_tokens(line: Column) -> Column:
    """Split on spaces and tabs and drop standalone punctuation, preserving order and duplicates."""
    tokens = F.split(F.replace(line, F.lit("\t"), F.lit(" ")), " ")
    return functools.reduce(F.array_remove, ("", *PUNCTUATION), tokens)


def pad(text: Column, width: int) -> Column:
    """Right-align the text, or left-align it if `width` is negative. Never truncates."""
    pad_fn = F.lpad if width > 0 else F.rpad
    return pad_fn(text, F.greatest(F.length(text), F.lit(abs(width))), " ")


def remove_substring(text: Column, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(text, F.lit(substring), F.lit(""))


def quoted_parts(text: Column) -> Column:
    """Extract all double-quoted substrings in order. Matches cannot span lines."""
    return F.regexp_extract_all(text, F.lit(r'"([^"\n]*)"'), 1)


def clean_label(text: Column) -> Column:
    """Keep only runs of ASCII letters and digits, joined by single underscores."""
    return F.btrim(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit("_"))


def replace_extension(path: Column, extension: str) -> Column:
    """Replace the last extension of a path, ignoring dots in directory names."""
    return F.concat(F.regexp_replace(path, r"\.[^./]*\z", ""), F.lit(f".{extension}"))


def normalize_path(path: Column) -> Column:
    """Collapse redundant separators, `.` and `..` in a path: `./a//b/../c` becomes `a/c`."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        should_pop = (segment == "..") & (F.try_element_at(acc, F.lit(-1)) != "..")
        parent = F.slice(acc, 1, F.size(acc) - 1)
        return F.when(should_pop, parent).otherwise(F.array_append(acc, segment))

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.concat(
        F.when(path.startswith("/"), "/").otherwise(""), F.array_join(resolved, "/")
    )
