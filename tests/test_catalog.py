"""Catalog steps and the whole catalog on neutral rows with known results."""

from scribeflow.operators import catalog as ops
from scribeflow.operators.contracts import CATALOG_CONTRACT, ContractViolation, check
from scribeflow.plans.catalog import build_catalog, catalog_outcomes

from tests import neutral


def test_golden_catalog(spark):
    links, _, _, _, _, known = neutral.frames(spark)
    cat = build_catalog(links, neutral.rules_of(spark), known)
    got = {(r.video_id, r.section, r.speaker, r.title) for r in cat.collect()}
    assert got == neutral.EXPECTED_CATALOG
    urls = {r.video_url for r in cat.collect()}
    assert "https://media.example.org/watch?id=7" in urls


def test_outcomes_match_catalog(spark):
    links, _, _, _, _, known = neutral.frames(spark)
    out = catalog_outcomes(links, neutral.rules_of(spark), known)
    assert {r.pos: r.outcome for r in out.collect()} == neutral.EXPECTED_OUTCOMES


def test_normalized_keys_reach_rewritten_sections(spark):
    links, _, _, _, _, known = neutral.frames(spark)
    cat = build_catalog(links, neutral.rules_of(spark, normalize_keys=True), known)
    got = {r.video_id: r.speaker for r in cat.collect()}
    assert got[12] == "doctor bo kim"


def test_blocked_is_exact_and_before_rewrites(spark):
    df = spark.createDataFrame([("music",), ("music2020",), (" music",), (None,)], "section string")
    blocked = spark.createDataFrame([("music",)], "section string")
    assert sorted(r.section for r in ops.drop_blocked(df, blocked).collect()) == [" music", "music2020"]


def test_rewrites_are_unicode_aware(spark):
    rules = neutral.rules_of(spark).rewrites
    df = spark.createDataFrame([("café2021", "dr.x"), ("x١٢٣٤", "dr dré")], "section string, title string")
    got = [tuple(r) for r in ops.apply_rewrites(df, rules).collect()]
    assert got[0] == ("café2021", "doctorx")  # [a-z] does not reach across 'é'
    assert got[1] == ("x ١٢٣٤", "doctor dré")  # Unicode \d; no \b between 'r' and 'é'


def test_alias_order_not_position(spark):
    df = spark.createDataFrame([("s1", "evaluate", "doctor kim with ann lee")], "section string, speaker string, "
                                                                               "title string")
    out = ops.resolve_speakers(df, [(a, s) for _, a, s in neutral.ALIASES]).first()
    assert (out.speaker, out.title) == ("doctor ann lee", "doctor ann lee s1")


def test_contract_raise_and_report(spark):
    bad = spark.createDataFrame([(1, "ab", "unknown", "t", "x")], CATALOG_CONTRACT.schema_ddl())
    report = {(r.column, r.rule): r.n_bad for r in check(bad, CATALOG_CONTRACT).collect()}
    assert report[("section", "min_length")] == 1 and report[("title", "min_length")] == 1
    assert report[("video_url", "pattern")] == 1 and report[("video_id", "present")] == 0
    try:
        check(bad, CATALOG_CONTRACT, "raise")
    except ContractViolation as exc:
        assert "section.min_length=1" in str(exc)
    else:
        raise AssertionError("expected a contract violation")


def test_contract_present_and_unique(spark):
    df = spark.createDataFrame([(1, "abc", "abc", "abc"), (1, "abc", "abc", "abc")],
                               "video_id int, section string, speaker string, title string")
    report = {(r.column, r.rule): r.n_bad for r in check(df, CATALOG_CONTRACT).collect()}
    assert report[("video_id", "present")] == 1
    assert report[("video_url", "present")] == 1 and report[("video_url", "not_null")] is None
    assert report[("video_id", "unique")] == 1
