"""Dropping lines that many documents share.

Texts are exploded into lines and the lines' keys hashed; documents are counted
per key, and the keys found too often drop their lines.  Only ids, positions and
hashes are shuffled for that.  The positions to drop then meet each text once, and
the other lines are put together again in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scribeflow.llm.tables import stored
from scribeflow.operators.evaluation import evaluate_once

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    key = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """``docs`` with ``text`` cut down to its own lines, ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``.  A line goes, wherever it stands, if its key has at least
    ``min_length`` characters and appears in at least ``min_documents`` different
    documents (by ``doc_id``; null counts as one document).  ``n_lines`` counts the
    lines before.  One row per input row, repeated rows included; a null text counts
    as one empty line and becomes an empty text.  Columns of ``docs`` named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).drop("n_lines", "n_dropped")
    # rows that are equal in id and text lose the same lines, so these two tell rows apart
    doc, text = F.struct("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash")
    # named before texts are split, else each line would hash its whole text again
    named = evaluate_once(docs.select("doc_id", "text"), doc=F.struct("doc_id"), text_hash=F.xxhash64("text"))
    lines = (named.select("doc", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
             .select("doc", "text_hash", "pos", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_length)
             .select("doc", "text_hash", "pos", F.xxhash64("key").alias("key"), F.crc32("key").alias("check")))
    # stored first, so that Spark can split a line that is nearly everywhere over several tasks of the join
    shared = stored(lines.groupBy("key", "check", "doc").agg(F.lit(1).alias("one"))
                    .groupBy("key", "check").agg(F.count("one").alias("n"))
                    .where(F.col("n") >= min_documents).select("key", "check"), "shared_lines")
    positions = evaluate_once(lines.join(shared, ["key", "check"]).groupBy("doc", "text_hash").agg(F.collect_set("pos").alias("set")),
                              gone=F.sort_array("set"))
    # one flag for each line up to the last that goes, so that each line looks up its own
    flags = F.flatten(F.transform("gone", lambda p, i: F.concat(
        F.array_repeat(F.lit(False), (p - F.coalesce(F.get("gone", i - 1), F.lit(-1)) - 1).cast("int")), F.array(F.lit(True)))))
    dropped = evaluate_once(positions.select("doc", "text_hash", "gone"), goes=flags).select(
        "doc", "text_hash", "goes", F.size("gone").cast("long").alias("n_gone"))
    names = docs.columns
    row = docs.select(F.struct(*names).alias("row"), doc, text)
    lines_of = F.split("row.text", "\n", -1)
    kept = F.when(F.col("goes").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.filter(lines_of, lambda _, i: ~F.coalesce(F.get("goes", i), F.lit(False))), "\n"))
    return row.join(dropped, ["doc", "text_hash"], "left").select(
        *[(kept if n == "text" else F.col("row").getField(n)).alias(n) for n in names],
        F.size(lines_of).cast("long").alias("n_lines"),
        F.coalesce("n_gone", F.lit(0)).cast("long").alias("n_dropped"))
