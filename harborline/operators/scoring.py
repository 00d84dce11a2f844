"""Quantile thresholds and weighted rule scoring.

``exact_quantiles`` finds nearest-rank quantiles without sorting the column or
holding all values in one task: an approximate quantile sketch (mergeable,
map-side) brackets the answer, one more aggregate counts the rows below and inside
the bracket, and only the values inside the bracket are ranked.  When the bracket
is still too large it is narrowed again, so the work stays bounded at any scale.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_rank(q: float, n: int) -> int:
    """1-based rank of the nearest-rank q-quantile of n values: ceil(q * n), at least 1."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def approx_quantiles(df: DataFrame, cols: Sequence[str], q: float = 0.95, accuracy: int = 10_000) -> dict:
    """Approximate q-quantiles (rank error at most n / accuracy), one aggregate for all columns."""
    row = df.agg(*[F.percentile_approx(F.col(c), q, accuracy).alias(c) for c in cols]).collect()[0]
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def exact_quantiles(df: DataFrame, cols: Sequence[str], q: float = 0.95, accuracy: int = 10_000,
                    max_candidates: int = 100_000) -> dict:
    """Exact nearest-rank q-quantiles: the smallest v with at least q of the non-NULL values <= v.

    NULL when a column has no values.  All columns share each pass: (1) counts and
    a sketch bracket around rank ceil(q*n), (2) counts below and inside the bracket,
    (3) the few (value, count) pairs inside it.  Rows are never collected; at most
    ``max_candidates`` pairs per column reach the driver, and a bracket that is
    still too wide is narrowed again over its own rows.
    """
    eps = 1.0 / accuracy
    lo_q, hi_q = max(0.0, q - 2 * eps), min(1.0, q + 2 * eps)
    vals = {c: F.col(c).cast("double") for c in cols}
    first = df.agg(*[x for c in cols for x in (
        F.count(vals[c]).alias(f"n_{c}"),
        F.percentile_approx(vals[c], [lo_q, hi_q], accuracy).alias(f"b_{c}"),
        F.min(vals[c]).alias(f"min_{c}"), F.max(vals[c]).alias(f"max_{c}"))]).collect()[0]
    state = {}
    for c in cols:
        n = int(first[f"n_{c}"])
        if n == 0:
            continue
        b = first[f"b_{c}"]
        state[c] = {"k": nearest_rank(q, n), "lo": float(b[0]), "hi": float(b[1]),
                    "min": float(first[f"min_{c}"]), "max": float(first[f"max_{c}"])}
    if state:
        counts = df.agg(*[x for c, st in state.items() for x in (
            F.count_if(vals[c] < st["lo"]).alias(f"below_{c}"),
            F.count_if((vals[c] >= st["lo"]) & (vals[c] <= st["hi"])).alias(f"in_{c}"))]).collect()[0]
        for c, st in state.items():
            below, inside = int(counts[f"below_{c}"]), int(counts[f"in_{c}"])
            if not (below < st["k"] <= below + inside):
                # The sketch missed (should not happen): fall back to the full range.
                st.update(lo=st["min"], hi=st["max"], below=0)
            else:
                st["below"] = below
    out = {c: None for c in cols}
    for c, st in state.items():
        values = df.select(vals[c].alias("v")).where(F.col("v").isNotNull())
        out[c] = _exact_quantile(values, st["k"], st["lo"], st["hi"], st["below"], accuracy, max_candidates)
    return out


def _exact_quantile(values: DataFrame, k: int, lo: float, hi: float, below: int, accuracy: int,
                    max_candidates: int):
    """The rank-k value, known to lie in [lo, hi] with ``below`` values under lo."""
    eps = 1.0 / accuracy
    while True:
        inside = values.where(F.col("v").between(lo, hi))
        pairs = inside.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
        few = pairs.limit(max_candidates + 1).collect()
        if len(few) <= max_candidates:
            return _walk(sorted((float(r["v"]), int(r["c"])) for r in few), k - below)
        target = (k - below) / inside.count()
        first, last = inside.agg(F.percentile_approx("v", [max(0.0, target - 2 * eps), min(1.0, target + 2 * eps)],
                                                     accuracy)).collect()[0][0]
        under, within = inside.agg(F.count_if(F.col("v") < first), F.count_if(F.col("v").between(first, last))).collect()[0]
        if under < k - below <= under + within and (first, last) != (lo, hi):
            lo, hi, below = first, last, below + under
            continue
        # The sketch narrows no further: halve the range instead, which always ends.
        middle = max(lo, -sys.float_info.max) / 2 + min(hi, sys.float_info.max) / 2
        lower = inside.where(F.col("v") <= middle).count()
        if lower >= k - below:
            hi = middle
        else:
            lo, below = math.nextafter(middle, math.inf), below + lower


def _walk(pairs, rank: int):
    """The value of 1-based ``rank`` in sorted (value, count) pairs."""
    seen = 0
    for v, c in pairs:
        seen += c
        if seen >= rank:
            return v
    return pairs[-1][0] if pairs else None


@dataclass(frozen=True)
class ScoreRule:
    """A weighted rule: fires when ``predicate`` is TRUE (NULL does not fire)."""

    rule_id: str
    label: str
    weight: int
    predicate: Column


def fired(rule: ScoreRule) -> Column:
    return F.coalesce(rule.predicate, F.lit(False))


def weighted_score(rules: Sequence[ScoreRule]) -> Column:
    """Sum of the weights of the fired rules."""
    total = F.lit(0)
    for r in rules:
        total = total + F.when(fired(r), F.lit(r.weight)).otherwise(F.lit(0))
    return total.cast("int")


def score_bands(score: Column, cuts: Sequence[tuple[int, str]], default: str) -> Column:
    """Band label for a score: the first ``(minimum, label)`` whose minimum is reached."""
    expr = None
    for minimum, label in cuts:
        expr = F.when(score >= minimum, F.lit(label)) if expr is None else expr.when(score >= minimum, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def triggered_rules(rules: Sequence[ScoreRule]) -> Column:
    """Labels of the fired rules, in rule order."""
    return F.filter(F.array(*[F.when(fired(r), F.lit(r.label)) for r in rules]), lambda x: x.isNotNull())


def rule_hit_counts(scored: DataFrame, rules: Sequence[ScoreRule], labels_col: str = "triggered_rules",
                    band_col: str = "priority", band: str = "HIGH") -> DataFrame:
    """Per rule: rows whose labels contain it, and those of them in ``band`` (one aggregate)."""
    aggs = []
    for i, r in enumerate(rules):
        hit = F.array_contains(F.col(labels_col), r.label)
        aggs += [F.count_if(hit).alias(f"f{i}"), F.count_if(hit & (F.col(band_col) == band)).alias(f"h{i}")]
    wide = scored.agg(*aggs)
    entries = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.label).alias("label"),
                        F.lit(r.weight).cast("int").alias("weight"),
                        F.col(f"f{i}").cast("bigint").alias("rows_fired"),
                        F.col(f"h{i}").cast("bigint").alias("high_rows"))
               for i, r in enumerate(rules)]
    return wide.select(F.inline(F.array(*entries)))
