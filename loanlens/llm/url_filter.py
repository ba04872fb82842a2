"""Classify web pages by URL using explicit allow/block rules, falling back to a weighted term blocklist."""

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import add_columns, sanitize_utf8

ALLOW, BLOCK = "allow", "block"

# A single match on any of these terms flags a URL as adult content, gambling, drug spam or malware.
STRICT_TERMS = frozenset(
    "camgirls casino casinos cialis hentai keygen milf porn porno sexcam sportsbook viagra warez xxx".split()
)
# Terms that are harmless alone but suspicious in combination, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult betting bets erotic escort jackpot nude nudes pills poker slots spam".split(),
        0.8,
    ),
    **dict.fromkeys(
        "ads adserver bet cams crack dating lottery payday pharma replica sex sexy torrent".split(),
        0.6,
    ),
    **dict.fromkeys(
        "bonus cash cheap click girls prize promo track tracker win winner".split(), 0.4
    ),
    **dict.fromkeys("buy deal farm free hot live offer online x".split(), 0.2),
}

EVIDENCE_FIELDS = {
    "strict_hits": pa.int32(),
    "soft_hits": pa.int32(),
    "soft_weight": pa.float64(),
}


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=lambda: SOFT_TERMS)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0

    def weigh(self, urls: pa.Array) -> pa.StructArray:
        """Return the strict and soft match counts, total soft weight and matched terms for each URL."""
        rows = []
        for url in urls.to_pylist():
            terms = self.terms_in(url or "")
            weights = [self.soft[term] for term in terms - self.strict]
            rows.append(
                (
                    len(terms) - len(weights),
                    len(weights),
                    round(math.fsum(weights), 9),
                    sorted(terms),
                )
            )
        return pa.array(
            rows, pa.struct({**EVIDENCE_FIELDS, "terms": pa.list_(pa.string())})
        )

    def terms_in(self, url: str) -> set[str]:
        """Return the terms found in the decoded URL, ignoring case and skipping matches adjacent to a letter."""
        if not self.strict and not self.soft:
            return set()
        text = f" {unquote(url).lower()} "
        return {
            term
            for end_index, (length, term) in self._automaton.iter(
                text, 1, len(text) - 1
            )
            if not text[end_index - length].isalpha()
            and not text[end_index + 1].isalpha()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in [*self.soft, *self.strict]:
            automaton.add_word(term.lower(), (len(term.lower()), term))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    blocklist: TermBlocklist | None = None,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (if any), ``verdict`` and the fields from ``TermBlocklist.weigh``.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to ``allow`` or ``block``. A rule matches its
    host and all subdomains when the URL path starts with its prefix. The longest matching rule takes precedence, with
    ties broken by the longer host. If no rule matches, the blocklist is applied to the full URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Null URLs are allowed.
    Rows are classified independently, without a shuffle.
    """
    rules = rules or {}
    blocklist = blocklist or TermBlocklist()
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    url, url_pattern = sanitize_utf8(url_col), "://([^/?#]*)([^?#]*)"
    host, path = (
        F.coalesce(F.regexp_extract(url, url_pattern, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    matched_rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    with_rule_df = parsed_df.withColumns(
        {"rule": matched_rule["rule"], "verdict": matched_rule["verdict"]}
    )

    schema = "strict_hits int, soft_hits int, soft_weight double, terms array<string>"
    is_suspicious = (F.col("soft_hits") >= blocklist.min_soft_terms) & (
        F.col("soft_weight") >= blocklist.min_soft_weight
    )
    term_verdict = F.when((F.col("strict_hits") > 0) | is_suspicious, BLOCK).otherwise(
        ALLOW
    )
    return add_columns(with_rule_df, url, blocklist.weigh, schema).withColumn(
        "verdict", F.coalesce("verdict", term_verdict)
    )


def _longest_matching_rule(
    rules: Mapping[str, str], host: Column, path: Column
) -> Column:
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        domain, slash, prefix = rule.partition("/")
        is_match = (
            (host == domain.lower()) | host.endswith(f".{domain.lower()}")
        ) & path.startswith(slash + prefix)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
