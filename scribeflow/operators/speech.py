"""How speakers talk: phrases that set them apart, and who is likely to have given a talk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scribeflow.functions.hashing import digest
from scribeflow.operators.evaluation import evaluate_once
from scribeflow.operators.ranking import terms
from scribeflow.session import stored

TIE_DECIMALS = 6
#: Words that speakers are taken to share before their own count: the weight of everyone's talk in each speaker's.
SHARED_WORDS = 1000.0


def telling_phrases(texts: DataFrame, k: int = 20, unnamed: str = "unknown") -> DataFrame:
    """The ``k`` two-word phrases of each speaker that differ most from everyone else's use.

    ``texts`` has ``speaker`` and ``transcript``.  Phrases are scored by the log-likelihood ratio of their
    counts, and only those a speaker uses more than expected qualify.  ``unnamed`` texts count among the others' only.
    """
    split = evaluate_once(texts.select("speaker", "transcript"), terms=terms(F.col("transcript"))).select("speaker", "terms")
    pairs = F.transform(F.slice("terms", 2, F.greatest(F.size("terms") - 1, F.lit(0))), lambda t, i: F.concat(F.get("terms", i), F.lit(" "), t))
    counts = stored(split.select("speaker", F.explode(pairs).alias("phrase")).groupBy("speaker", "phrase").agg(F.count("*").alias("a")),
                    "phrase_counts")
    of_all = counts.groupBy("phrase").agg(F.sum("a").alias("in_all"))
    of_speaker = counts.groupBy("speaker").agg(F.sum("a").alias("s"))
    total = counts.agg(F.sum("a")).first()[0] or 1
    a, b = F.col("a"), F.col("in_all") - F.col("a")
    expected = F.col("s") * F.col("in_all") / F.lit(float(total))
    others = F.when(b > 0, b * F.log(b / (F.col("in_all") - F.col("expected")))).otherwise(0.0)
    scored = (counts.where(F.col("speaker") != unnamed).join(of_all, "phrase").join(of_speaker, "speaker")
              .withColumn("expected", expected).where(a > F.col("expected"))
              .withColumn("score", 2 * (a * F.log(a / F.col("expected")) + others)))
    order = Window.partitionBy("speaker").orderBy(F.round("score", TIE_DECIMALS).desc(), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "speaker", "rank", "phrase", F.col("a").alias("occurrences"), "score")


def likely_speakers(talks: DataFrame) -> DataFrame:
    """``talk_id``, ``speaker`` and ``confidence`` for each talk that names no speaker.

    Speakers favour some words.  Each word of a talk speaks for a speaker by how much more often it
    occurs in the speaker's named talks than in all of them, and counts by the logarithm of its occurrences, since a
    talk repeats the words of its topic.  ``confidence`` is the speaker's share of the likelihood.  Both are null
    for texts without letters or digits and where no talk names a speaker.  A talk whose words no named talk has
    goes to the speaker with most talks.  Texts with the same words in the same order are judged once.
    """
    split = evaluate_once(talks.select("talk_id", "speaker", "text"), terms=terms(F.col("text")))
    words = stored(split.withColumn("terms", F.when(F.exists("terms", lambda t: t.rlike(r"\p{L}")), F.col("terms")))
                   .select("talk_id", "speaker", "terms", digest(F.array_join("terms", " ")).alias("said")), "talk_words")

    def weighed(rows: DataFrame, *key: str) -> DataFrame:
        counts = rows.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").agg(F.count("*").alias("f"))
        return counts.select(*key, "term", F.log(1.0 + F.col("f")).alias("weight"))

    known = stored(weighed(words.where("speaker is not null"), "talk_id", "speaker")
                   .groupBy("speaker", "term").agg(F.sum("weight").alias("own")), "speaker_words")
    in_all = known.groupBy("term").agg(F.sum("own").alias("in_all"))
    of_speaker = known.groupBy("speaker").agg(F.sum("own").alias("size"))
    total = F.lit(known.agg(F.sum("own")).first()[0] or 1.0)
    evidence = known.join(in_all, "term").select(
        "speaker", "term", F.log(1 + F.col("own") * total / (SHARED_WORDS * F.col("in_all"))).alias("evidence"))

    asked = words.where("speaker is null").select("talk_id", "said")
    texts = weighed(words.where("speaker is null and said is not null").select("said", "terms").dropDuplicates(["said"]), "said")
    texts = texts.join(in_all.select("term"), "term", "left_semi")
    length = texts.groupBy("said").agg(F.sum("weight").alias("length"))
    scores = (texts.join(evidence, "term").groupBy("said", "speaker").agg(F.sum(F.col("weight") * F.col("evidence")).alias("score"))
              .join(of_speaker, "speaker").join(length, "said")
              .withColumn("score", F.col("score") - F.col("length") * F.log(1 + F.col("size") / SHARED_WORDS)))
    ranked = scores.groupBy("said").agg(F.sort_array(F.collect_list(F.struct("score", "speaker")), asc=False).alias("all"))
    share = 1 / F.aggregate("all", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s["score"] - F.get("all", 0)["score"]))
    best = ranked.select("said", F.get("all", 0)["speaker"].alias("speaker"), share.alias("confidence"))

    named = words.where("speaker is not null").groupBy("speaker").count()
    most = named.orderBy(F.desc("count"), "speaker").first()
    usual, part = (most["speaker"], most["count"] / named.agg(F.sum("count")).first()[0]) if most else (None, None)
    has_words = F.col("said").isNotNull()
    return asked.join(best, "said", "left").select(
        "talk_id", F.coalesce("speaker", F.when(has_words, F.lit(usual).cast("string"))).alias("speaker"),
        F.coalesce("confidence", F.when(has_words, F.lit(part).cast("double"))).alias("confidence"))
