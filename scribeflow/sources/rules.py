"""Rewrite rules and speaker aliases as ordered lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RewriteRules:
    """Ordered (pattern, replacement) lists for sections and titles."""

    section: tuple[tuple[str, str], ...]
    title: tuple[tuple[str, str], ...]


def load_rewrite_rules(rules: DataFrame) -> RewriteRules:
    """Rules by target, ordered by priority (then rule_id)."""
    rows = rules.select("target", "priority", "rule_id", "pattern", "replacement").collect()
    rows = sorted(rows, key=lambda r: (r.target, r.priority, r.rule_id))
    by_target = {"section": [], "title": []}
    for r in rows:
        if r.target in by_target:
            by_target[r.target].append((r.pattern, r.replacement))
    return RewriteRules(tuple(by_target["section"]), tuple(by_target["title"]))


def load_aliases(aliases: DataFrame) -> tuple[tuple[str, str], ...]:
    """(alias, speaker) pairs in priority order, lowest priority number first."""
    rows = aliases.select("priority", "alias", "speaker").collect()
    return tuple((r.alias, r.speaker) for r in sorted(rows, key=lambda r: r.priority))
