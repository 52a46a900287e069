"""WebVTT captions as native array expressions.

A caption file becomes an array of cue texts without leaving the JVM: line ends
are normalised, the file is split into blocks at blank lines, blocks with a
timing line (optionally after a cue identifier) are cues, and their remaining
lines, joined with LF and stripped of tags such as <v Name>, are the cue text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scribeflow.functions.text import strip_ws


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst inlines a Column each time it is referenced, so an expression used
    several times is computed several times; binding it through a one-element
    ``transform`` makes every use read the same evaluated value.
    """
    return F.get(F.transform(F.array(value), body), 0)

# A cue timing line: 'start --> end' with optional hours and optional settings.
TIMING = r"^\s*(?:[0-9]+:)?[0-9]{2}:[0-9]{2}\.[0-9]{3}\s*-->\s*(?:[0-9]+:)?[0-9]{2}:[0-9]{2}\.[0-9]{3}"

# First line of a block that is never a cue, whatever its next lines look like.
NOT_A_CUE = r"^(?:NOTE|STYLE|REGION)(?:[ \t]|\z)"


def parse_cues(vtt: Column) -> Column:
    """Cue texts in file order; null unless the first line starts with 'WEBVTT'.

    Repeats and empty cues are kept; NOTE, STYLE and REGION blocks and the header
    are not cues; a header-only file gives an empty array.
    """
    return let(F.regexp_replace(vtt, "\r\n?", "\n"), lambda norm: _cues_of_normalized(norm, _cue_text))


def parse_timed_cues(vtt: Column) -> Column:
    """The same cues as ``text``, ``start_ms`` and ``end_ms``, in file order."""
    return let(F.regexp_replace(vtt, "\r\n?", "\n"), lambda norm: _cues_of_normalized(norm, _timed_cue))


def _cue_text(cue: Column) -> Column:
    """A cue's text: the lines after its timing line, without tags."""
    return F.regexp_replace(F.array_join(F.slice(cue["lines"], cue["t"] + 2, F.greatest(F.size(cue["lines"]), F.lit(1))), "\n"),
                            "<[^>]*>", "")


def _timed_cue(cue: Column) -> Column:
    times = F.split(F.get(cue["lines"], cue["t"]), "-->")
    return F.struct(_cue_text(cue).alias("text"), milliseconds(F.get(times, 0)).alias("start_ms"),
                    milliseconds(F.get(times, 1)).alias("end_ms"))


def milliseconds(time: Column) -> Column:
    """[hours:]minutes:seconds.milliseconds at the start of a text as a number; null if written otherwise."""
    def part(i: int) -> Column:
        return F.regexp_extract(time, r"^\s*(?:([0-9]+):)?([0-9]{2}):([0-9]{2})\.([0-9]{3})(?!\S)", i).try_cast("bigint")

    hours = F.when(part(2).isNotNull(), F.coalesce(part(1), F.lit(0)))
    return ((hours * 60 + part(2)) * 60 + part(3)) * 1000 + part(4)


def _cues_of_normalized(norm: Column, result: Callable[[Column], Column]) -> Column:
    # one character class per run of blank lines: a repeated group would recurse once a line
    even = F.regexp_replace(norm, "\n[ \t\n]*\n", "\n\n")
    blocks = F.split(F.regexp_replace(even, "\n[ \t\n]*\\z", ""), "\n\n")

    def block_lines(b: Column) -> Column:
        return F.split(b, "\n")

    def timing_at(lines: Column) -> Column:
        return (F.when(F.get(lines, 0).rlike(NOT_A_CUE), F.lit(-1))
                .when(F.get(lines, 0).rlike(TIMING), F.lit(0))
                .when(F.coalesce(F.get(lines, 1).rlike(TIMING), F.lit(False)), F.lit(1))
                .otherwise(F.lit(-1)))

    parsed = F.transform(blocks, lambda b, i: F.struct(
        i.alias("i"), block_lines(b).alias("lines")))
    located = F.transform(parsed, lambda s: F.struct(
        s["i"].alias("i"), s["lines"].alias("lines"), timing_at(s["lines"]).alias("t")))
    cue_blocks = F.filter(located, lambda s: (s["i"] > 0) & (s["t"] >= 0))
    cues = F.transform(cue_blocks, result)
    return F.when(norm.startswith("WEBVTT"), cues)


def collapse_repeats(cues: Column) -> Column:
    """Drop a cue equal to the one just before it; the first is compared with ''.

    The array is bound once (see ``let``), so comparing each cue with its
    predecessor reads the bound value instead of evaluating the array again.
    """
    return let(cues, lambda c: F.filter(c, lambda x, i: x != F.coalesce(F.get(c, i - 1), F.lit(""))))


def collapse_timed_repeats(cues: Column) -> Column:
    """The same for cues with times; a dropped repeat doesn't lengthen the cue it repeats."""
    return let(cues, lambda c: F.filter(c, lambda x, i: x["text"] != F.coalesce(F.get(c, i - 1)["text"], F.lit(""))))


def cues_to_text(cues: Column) -> Column:
    """Join kept cues with single spaces and strip white space from both ends."""
    return strip_ws(F.array_join(collapse_repeats(cues), " "))


def captions_to_text(vtt: Column) -> Column:
    """Plain transcript text of a caption file; null when it is not WebVTT."""
    return cues_to_text(parse_cues(vtt))
