"""Text cleaning and tokenization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that landed files write in place of a missing value.
MISSING_SENTINELS = ("unknown", "None", "Nan")

LETTER_RUN = r"\p{L}+"


def null_if_sentinel(col: Column) -> Column:
    """NULL for the exact sentinel strings, the value otherwise."""
    return F.when(col.isin(*MISSING_SENTINELS), F.lit(None)).otherwise(col)


def sentinel_if_null(col: Column, source: Column) -> Column:
    """The value, or the string that a source's files write in place of a missing one."""
    return F.coalesce(col, F.when(source == "yelp", "None").when(source == "311", "Nan").otherwise("unknown"))


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (including tabs, which ``trim`` keeps)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_review_text(col: Column) -> Column:
    """Delete CR and LF (no space added), strip padding; an empty result is NULL."""
    stripped = strip_space(F.regexp_replace(col, r"[\r\n]", ""))
    return F.when(stripped == "", F.lit(None)).otherwise(stripped)


def ascii_only(col: Column) -> Column:
    """Drop every character outside 7-bit ASCII."""
    return F.regexp_replace(col, r"[^\x00-\x7F]", "")


def letter_tokens(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(LETTER_RUN), 0)


def words(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{Nd}]+"), 0), F.array().cast("array<string>"))


def sentences(col: Column) -> Column:
    """Split after '.', '!' or '?' followed by white space; empty pieces dropped."""
    pieces = F.split(col, r"(?<=[.!?])\s+")
    return F.filter(pieces, lambda s: F.length(strip_space(s)) > 0)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    A computed array referenced inside a lambda would be recomputed for every
    element; binding it as the lambda variable of a one-element transform
    computes it once per row.
    """
    return F.transform(F.array(value), body)[0]


def slug(value: str) -> str:
    """Lower-case, runs of non-alphanumerics to one '_', trimmed of '_'."""
    import re

    return re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")
