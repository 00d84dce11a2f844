"""Quality rules whose cutoffs come with a guarantee on wrongly rejected good documents.

Half of the labelled documents proposes a ladder of cutoffs, from loose to strict.  The
other half, held out, tests the ladder in each stratum step by step: a step stands if an
exact binomial test shows that it rejects at most the allowed share of good documents, and
the first step that fails ends the test, so the steps need no correction for their number.
The strata share the error rate equally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.llm.textstats import add_text_stats
from harborline.session import materialize

#: What a rule measures; a document is rejected where any of them exceeds its cutoff.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "chars_per_word": "word_chars / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
}
#: Shares of good documents beyond each step's cutoffs in the proposing half, loose to strict.
LADDER = (0.0, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated passages."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def binomial_tail(errors: int, trials: int, rate: float) -> float:
    """Exact probability of at most ``errors`` in ``trials`` at this error rate."""
    if errors >= trials:
        return 1.0
    log_rate, log_rest = math.log(rate), math.log1p(-rate)
    log_choose = math.lgamma(trials + 1)
    terms = (log_choose - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * log_rate + (trials - k) * log_rest
             for k in range(errors + 1))
    return min(1.0, math.fsum(math.exp(t) for t in terms))


def certified_steps(false_rejections: list[int], good: int, most_rejected: float, error: float) -> int:
    """How many steps from the loosest on pass the exact test in a row."""
    steps = 0
    for errors in false_rejections:
        if errors > most_rejected * good or binomial_tail(errors, good, most_rejected) > error:
            break
        steps += 1
    return steps


def _measures() -> dict[str, Column]:
    return {name: F.coalesce(F.expr(f"try_divide({ratio.replace(' / ', ', ')})"), F.lit(0.0))
            for name, ratio in MEASURES.items()}


def learn_cutoffs(rated: DataFrame, labels: DataFrame, stratum: str, most_rejected: float = 0.01,
                  error: float = 0.05) -> dict[str, list[float]]:
    """Cutoffs by stratum, in the order of ``MEASURES``; strata that certify no step are left out.

    Only counts reach the driver: one row per stratum with enough labels to certify
    anything, which bounds their number by the labels over ``log(1 / error) / most_rejected``.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("__good"))
    labelled = (rated.withColumns(_measures()).join(known, "doc_id")
                .where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
                .select(F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit("")).alias("__stratum"), "__good",
                        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("__held_out"), *MEASURES))
    quantiles = [1.0 - share for share in LADDER]
    proposed = labelled.where("__good AND NOT __held_out").agg(
        *[F.percentile_approx(m, quantiles, 100_000).alias(m) for m in MEASURES]).first()
    if proposed[0] is None:
        return {}
    ladder = [[proposed[m][step] for m in MEASURES] for step in range(len(LADDER))]

    rejects = [F.greatest(*[(F.col(m) > cut).cast("int") for m, cut in zip(MEASURES, cuts)]) for cuts in ladder]
    enough = math.log(1 / error) / most_rejected
    counts = (labelled.where("__held_out").groupBy("__stratum")
              .agg(F.count_if("__good").alias("good"),
                   F.array(*[F.sum(F.when(F.col("__good"), r).otherwise(0)) for r in rejects]).alias("wrong"),
                   F.array(*[F.sum(F.when(F.col("__good"), 0).otherwise(r)) for r in rejects]).alias("right"))
              .where(F.col("good") >= enough).collect())
    cutoffs = {}
    for row in counts:
        steps = certified_steps(row.wrong, row.good, most_rejected, error / len(counts))
        if steps:  # the loosest of the certified steps that reject the most bad documents
            cutoffs[row["__stratum"]] = ladder[max(range(steps), key=lambda s: (row.right[s], -s))]
    return cutoffs


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", keep_text: bool = True,
                    most_rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """``docs`` with the counts of their texts, ``base_failed`` and ``kept``.

    ``labels`` holds doc_id and quality (1 is good).  With confidence ``1 - error``, no
    stratum loses more than ``most_rejected`` of the good documents that pass the base
    rules.  Strata with too few labels keep all that pass them.  A null or empty text
    fails the base rules, a null stratum is a stratum of its own, repeated rows are judged
    alike, and columns named like an added one are replaced.
    """
    rated = materialize(add_text_stats(docs, drop_text=not keep_text), docs.sparkSession, "rated-documents")
    cutoffs = learn_cutoffs(rated, labels, stratum, most_rejected, error)
    exceeds = F.lit(False)
    own, measured = F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit("")), _measures()
    for value, cuts in cutoffs.items():
        above = F.lit(False)
        for name, cut in zip(MEASURES, cuts):
            above = above | (measured[name] > cut)
        exceeds = F.when(own == value, above).otherwise(exceeds)
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return rated.withColumns({"base_failed": failed, "kept": ~failed & ~exceeds})
