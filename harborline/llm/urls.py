"""Judge page addresses by host rules and a weighted vocabulary."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from harborline.llm.arrow import add_columns, without

#: Most terms of a vocabulary table; they travel with every task.
MAX_TERMS = 200_000

#: One of these in an address is enough to reject it.
STRICT_TERMS = ("casino", "porn", "porno", "slots", "viagra", "xxx")
#: Several different ones of these in an address reject it.
SOFT_TERMS = ("adult", "ads", "bet", "bets", "bonus", "cheap", "deals", "escort", "free", "loan", "loans", "pills",
              "poker", "promo", "sex", "track", "tracker", "win")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; empty where it is null or has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = part(r"(?s)\A.*?://([^/?#]*)")
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            part(r"(?s)\A.*?://[^/?#]*([^?#]*)"))


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule of (verdict, host, path), or nulls.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def read_vocabulary(terms: DataFrame, strict_from: float = 1.0) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(strict, soft) terms of a table ``term, weight``, to be passed to ``filter_urls``.

    A term is strict if its highest weight is at least ``strict_from``, and soft otherwise,
    also without a weight.  Letter case and spaces around a term do not matter, null and
    empty terms are left out, and more than ``MAX_TERMS`` different terms are an error.
    """
    term = F.lower(F.trim("term"))
    rows = (terms.where(term != "").groupBy(term.alias("term")).agg(F.max("weight").alias("weight"))
            .orderBy("term").limit(MAX_TERMS + 1).collect())
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the vocabulary has more than {MAX_TERMS} terms")
    strict = tuple(r.term for r in rows if r.weight is not None and r.weight >= strict_from)
    return strict, tuple(sorted({r.term for r in rows} - set(strict)))


class TermCounter:
    """Counts distinct strict and soft terms that stand between non-alphanumeric characters."""

    def __init__(self, strict: tuple[str, ...], soft: tuple[str, ...]):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (0, strict)):
            for term in terms:
                self._automaton.add_word(term.lower(), (weight, term.lower()))
        self._automaton.make_automaton()

    def count(self, url: str | None) -> tuple[int, int]:
        text = f" {(url or '').lower()} "
        found = {hit for end, hit in self._automaton.iter(text)
                 if not text[end + 1].isalnum() and not text[end - len(hit[1])].isalnum()}
        soft = sum(weight for weight, _ in found)
        return len(found) - soft, soft


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url",
                strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
                soft_hits: int = 2) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``strict_hits``, ``soft_hits`` and ``verdict``.

    ``verdict`` is the longest fitting rule's, else ``block`` for an address with a strict
    term or at least ``soft_hits`` different soft ones, else ``allow``.  A null or empty
    address is allowed.  Columns named like an added one are replaced; other columns and
    repeated rows stay.
    """
    counts = StructType([StructField("strict_hits", IntegerType()), StructField("soft_hits", IntegerType())])

    def make():
        counter = TermCounter(strict, soft)
        return lambda urls: list(zip(*map(counter.count, urls))) or [[], []]

    source = without(pages, [c for c in ("host", "path", "rule", "verdict") if c != url.lower()])
    host, path = url_parts(F.col(f"`{url}`"))
    counted = add_columns(source, [url], counts, make).withColumns({"host": host, "path": path})
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    judged = F.when((F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_hits), "block").otherwise("allow")
    return counted.withColumns({"rule": rule, "verdict": F.coalesce(verdict, judged)})
