"""Text expressions shared by the extraction, classification and search jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.patterns import U


def extract(col: Column, pattern: str, group: int = 1, ignore_case: bool = False) -> Column:
    """Leftmost Unicode-aware match of ``pattern`` in ``col``; '' when none."""
    flags = "(?iU)" if ignore_case else U
    return F.regexp_extract(col, flags + pattern, group)


def ustrip(col: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_space(col: Column) -> Column:
    """Make every run of Unicode white space a single space."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def clean_markup(col: Column) -> Column:
    """Replace each tag by one space, then strip; entities stay as written."""
    return ustrip(F.regexp_replace(col, r"<[^>]+>", " "))


def cut(col: Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col, 1, n)


def first_nonempty(*cols: Column) -> Column:
    """The first value that is neither null nor '' (a blank match still wins)."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def blank_to_null(col: Column) -> Column:
    """Null when the value is null or only white space."""
    return F.when(ustrip(col) == "", F.lit(None).cast("string")).otherwise(col)


def is_present(col: Column) -> Column:
    """True when the value is neither null nor empty after trimming white space."""
    return F.coalesce(ustrip(col) != "", F.lit(False))


def has_text(col: Column) -> Column:
    """True when the value is neither null nor '' (spaces count as text)."""
    return F.coalesce(col != "", F.lit(False))


def lower_text(*cols: Column, sep: str = " ") -> Column:
    """Lower-cased concatenation of ``cols``, a null counting as ''."""
    return F.lower(F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols]))


def phrase_pattern(phrases) -> str:
    """One regex that finds any of the literal ``phrases``."""
    return "|".join(r"\Q" + p + r"\E" for p in phrases)


def contains_any(text: Column, phrases) -> Column:
    """True when ``text`` contains any phrase as a substring; false for null.

    A single alternation of quoted literals is compiled once per task and
    scans the text in one pass.
    """
    if not phrases:
        return F.lit(False)
    return F.coalesce(text.rlike(phrase_pattern(phrases)), F.lit(False))


def like_pattern(text: str) -> str:
    """Wrap user search text in % for ILIKE; its own % and _ stay wildcards.

    A backslash before an ordinary character is dropped, since the LIKE
    escape would otherwise reject it.
    """
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text) and text[i + 1] not in "%_\\":
            i += 1
            continue
        if ch == "\\" and i + 1 == len(text):
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"
