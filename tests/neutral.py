"""A small neutral configuration and link records with known catalog results."""

from scribeflow.plans.catalog import CatalogRules

BLOCKED = ["music"]
KNOWN_IDS = [99]
SECTION_RULES = [(1, "section", 1, r"(talks|clips)(doctor|dr)", "$1 $2"),
                 (2, "section", 2, r"dr\.", "doctor"),
                 (3, "section", 3, r"\bdr\b", "doctor"),
                 (4, "section", 4, r"([a-z]+)(\d{4})", "$1 $2"),
                 (5, "title", 1, r"dr\.", "doctor"),
                 (6, "title", 2, r"\bdr\b", "doctor"),
                 (7, "title", 3, r"([a-z]+)(\d{4})", "$1 $2")]
ALIASES = [(1, "doctor lee", "doctor ann lee"), (2, "ann lee", "doctor ann lee"),
           (3, "doctor kim", "doctor bo kim")]
LOOKUP = [("talks doctor lee", "doctor ann lee"), ("talks dr. kim", "doctor bo kim"),
          ("summit 2021", "evaluate"), ("panels", "unknown")]

# (pos, section, title, video_url) on listing 1
LINKS = [
    (1, "talksdr. lee", "recap2020", "/watch?id=007"),
    (2, "panels", "repeat", "?id=7"),
    (3, "summit2021", "dr kim and dr. lee", "?id=8"),
    (4, "summit2021", "opening", "?id=9"),
    (5, "panels", "with dr. kim", "?id=10"),
    (6, "music", "song", "?id=11"),
    (7, "panels", "song notes", "?id=11"),
    (8, "talks dr. kim", "lost", "?id=12"),
    (9, "misc", "unmapped", "?id=13"),
    (10, "panels", "shadowed", "?id=13"),
    (11, "panels", "seen", "?id=99"),
    (12, "panels", "no id", "/about"),
    (13, "panels", "odd link", "?vid=14&id=15"),
]
EXPECTED_CATALOG = {
    (7, "talks doctor lee", "doctor ann lee", "recap 2020"),
    (8, "summit 2021", "doctor ann lee", "doctor ann lee summit 2021"),
    (9, "summit 2021", "unknown", "opening"),
    (10, "panels", "unknown", "with doctor kim"),
    (11, "panels", "unknown", "song notes"),
    (14, "panels", "unknown", "odd link"),
}
EXPECTED_OUTCOMES = {1: "kept", 2: "duplicate_id", 3: "kept", 4: "kept", 5: "kept", 6: "blocked",
                     7: "kept", 8: "unmapped_section", 9: "unmapped_section", 10: "duplicate_id",
                     11: "ingested", 12: "null_id", 13: "kept"}


def frames(spark):
    links = spark.createDataFrame([(1, p, s, t, u) for p, s, t, u in LINKS],
                                  "listing_id long, pos long, section string, title string, video_url string")
    blocked = spark.createDataFrame([(b,) for b in BLOCKED], "section string")
    rules = spark.createDataFrame(SECTION_RULES, "rule_id long, target string, priority long, pattern string, "
                                                 "replacement string")
    aliases = spark.createDataFrame(ALIASES, "priority long, alias string, speaker string")
    lookup = spark.createDataFrame(LOOKUP, "section string, speaker string")
    known = spark.createDataFrame([(k,) for k in KNOWN_IDS], "video_id long")
    return links, blocked, rules, aliases, lookup, known


def rules_of(spark, normalize_keys=False):
    links, blocked, rules, aliases, lookup, known = frames(spark)
    return CatalogRules.load(blocked, rules, lookup, aliases, normalize_keys=normalize_keys)
