"""Text and URL expressions used by the log jobs.

Java regular expressions backtrack, so every pattern here is anchored or linear
in the length of the text; URLs can be several kilobytes long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits; \z so a trailing line break does not pass.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """First match's capture group, NULL when the pattern does not match.

    ``regexp_extract`` alone returns '' on no match, which would hide the
    difference between "no id" and "empty id".
    """
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def first_extract(text: Column, patterns: Sequence[str]) -> Column:
    """Capture of the first pattern that matches, else NULL."""
    return F.coalesce(*[extract_or_null(text, p) for p in patterns])


def char_count(text: Column, char: str) -> Column:
    """How often a single character occurs in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def segment(text: Column, index: int) -> Column:
    """Text between the ``index``-th and the next '/' (0 is before the first '/')."""
    return F.get(F.split(text, "/"), index)


def is_int64_text(text: Column) -> Column:
    """Signed ASCII digits that fit a 64-bit integer ('1.5', '0x1F', ' 7' fail)."""
    return F.coalesce(text.rlike(SIGNED_INTEGER) & text.try_cast("long").isNotNull(),
                      F.lit(False))


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | text.startswith(p)
    return cond


def classify(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
