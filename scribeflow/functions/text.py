"""Text expressions: white-space stripping, label normalisation, ordered rewrites."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scribeflow.config import WHITESPACE, WHITESPACE_CLASS

WS = f"[{WHITESPACE_CLASS}]"


def strip_ws(col: Column) -> Column:
    """Remove white space (line breaks included) from both ends.

    A pattern for the end of a text would be tried again at each space of a long run inside it.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def words(col: Column) -> Column:
    """Maximal runs of non-white-space characters, in order (empty for blank text)."""
    return F.filter(F.split(col, f"{WS}+"), lambda w: w != F.lit(""))


def normalize_section(col: Column) -> Column:
    """A heading's text as a section label: lower case."""
    return F.lower(col)


def normalize_title(col: Column) -> Column:
    """An anchor title as a label: ', " and spaces stripped from both ends, lower case.

    Tabs and other white space stay, as in the scraped link records.
    """
    return F.lower(F.btrim(col, F.lit("'\" ")))


def to_java_replacement(replacement: str) -> str:
    """Rule replacements may write groups as ${1}; Java wants $1."""
    return re.sub(r"\$\{(\d+)\}", r"$\1", replacement)


def rewrite_chain(col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered replace-all rules; each sees the previous rule's output.

    ``\\d``, ``\\w`` and ``\\b`` are Unicode-aware (``(?U)``); matching is
    case-sensitive.  Catalyst fuses the nested calls into one projection.
    """
    out = col
    for pattern, replacement in rules:
        out = F.regexp_replace(out, "(?U)" + pattern, to_java_replacement(replacement))
    return out


def code_points(col: Column) -> Column:
    """Length in code points, as a bigint."""
    return F.length(col).cast("bigint")
