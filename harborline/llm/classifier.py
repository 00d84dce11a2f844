"""Score documents for quality with a Bradley-Terry model of preference pairs.

Each pair sets a good document against a bad one.  The weights minimise the logistic loss
on the differences of their features, so a higher score means that a document would be
preferred.  Every labelled document that is not held out takes part in pairs, and the score
at the quantile of the bad ones' share among all of them is the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.llm.arrow import prepare
from harborline.llm.textstats import STATS, add_text_stats
from harborline.operators.scoring import exact_quantiles
from harborline.session import materialize

#: Documents of a group; all good ones of a group are compared with all bad ones of another.
GROUP_ROWS = 32

#: The threshold's place on the scale from 0 to 1.
ACCEPT = 0.7


def features(stats: dict[str, Column]) -> list[Column]:
    """What the model sees of a text, from its counts."""
    words = F.greatest(stats["n_words"], F.lit(1))
    share = lambda name, of=words: stats[name] / of
    capped = lambda value, most: F.least(value, F.lit(float(most)))
    return [
        F.log1p(stats["n_words"]), capped(share("word_chars"), 20), capped(share("n_symbols"), 3),
        share("n_repeat_words"), capped(share("n_dup_lines"), 1), share("n_distinct_words"),
        share("n_capitals", F.greatest(stats["word_chars"], F.lit(1))), capped(share("n_exclamations"), 3),
        (stats["n_words"] < 10).cast("double"),
    ]


@dataclass(frozen=True)
class PreferenceModel:
    """Linear scores over scaled features, with the score that a good document needs."""

    centre: list[float]
    weights: list[float]
    threshold: float

    def preference(self, values: list[Column]) -> Column:
        """The weighted sum of a document's features."""
        total = F.lit(0.0)
        for value, centre, weight in zip(values, self.centre, self.weights):
            total = total + (value - F.lit(centre)) * F.lit(weight)
        return total

    def score(self, stats: dict[str, Column]) -> Column:
        """Between 0 and 1; ``ACCEPT`` at the threshold."""
        raw = self.preference(features(stats)) + F.lit(float(np.log(ACCEPT / (1 - ACCEPT)) - self.threshold))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-raw))


def pair_groups(scaled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Groups of ``good`` documents, each with a group of ``bad`` ones to compare it with.

    ``scaled`` has ``doc_id``, ``is_good`` and ``values``.  Groups hold about ``GROUP_ROWS``
    documents.  Those of the more frequent label occur once, those of the other as often as
    needed, so no document is left out.
    """
    fewer = n_good <= n_bad  # the rarer label
    rare_groups = max(1, min(n_good, n_bad) // GROUP_ROWS)
    groups = max(rare_groups, math.ceil(max(n_good, n_bad) / GROUP_ROWS))

    def grouped(label: bool, count: int) -> DataFrame:
        group = F.pmod(F.xxhash64("doc_id", "values"), F.lit(count))
        return (scaled.where(F.col("is_good") == label).groupBy(group.alias("group"))
                .agg(F.flatten(F.sort_array(F.collect_list("values"))).alias("good" if label else "bad")))

    frequent = grouped(not fewer, groups).withColumn("group", F.pmod("group", F.lit(rare_groups)))
    return frequent.join(grouped(fewer, rare_groups), "group").select("good", "bad")


def loss_slopes(pairs: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean logistic loss over all pairs of each row's documents."""
    size = len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, gradient, curvature = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            for good, bad in zip(batch.column("good"), batch.column("bad")):
                better, worse = (side.values.to_numpy().reshape(-1, size) for side in (good, bad))
                lost = 1 / (1 + np.exp(np.clip((better @ weights)[:, None] - worse @ weights, -50, 50)))
                count += lost.size
                gradient -= lost.sum(axis=1) @ better - lost.sum(axis=0) @ worse
                bend = lost * (1 - lost)
                mixed = better.T @ bend @ worse
                curvature += (better.T * bend.sum(axis=1)) @ better + (worse.T * bend.sum(axis=0)) @ worse - mixed - mixed.T
        sums = np.concatenate(([count], gradient, curvature.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()], pa.list_(pa.float64()))], names=["sums"])

    # One short row of sums per task.
    total = np.sum([r.sums for r in pairs.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
    return total[1:size + 1] / total[0], total[size + 1:].reshape(size, size) / total[0]


def fit_preferences(rated: DataFrame, ridge: float = 1e-3) -> PreferenceModel:
    """Newton steps on the mean logistic loss of feature differences, good minus bad.

    ``rated`` has ``doc_id``, ``is_good`` and the features ``f0``, ``f1`` and so on.
    """
    names = [c for c in rated.columns if c not in ("doc_id", "is_good")]
    facts = rated.agg(F.count("*").alias("n"), F.count_if("is_good").alias("good"),
                      *[F.avg(c).alias(f"mean_{c}") for c in names],
                      *[F.stddev_pop(c).alias(f"scale_{c}") for c in names]).first()
    if not facts.n:  # nothing to learn from: every document is above the threshold
        return PreferenceModel([0.0] * len(names), [0.0] * len(names), -1.0)
    if facts.good in (0, facts.n):  # nothing to compare: every document is at or below the threshold
        return PreferenceModel([0.0] * len(names), [0.0] * len(names), 0.0 if facts.good else 1.0)
    centre, scale = [facts[f"mean_{c}"] for c in names], np.array([facts[f"scale_{c}"] for c in names]) + 1e-9
    scaled = F.array(*[(F.col(c) - F.lit(m)) / F.lit(float(s)) for c, m, s in zip(names, centre, scale)])
    pairs = materialize(pair_groups(rated.select("doc_id", "is_good", scaled.alias("values")), facts.good,
                                    facts.n - facts.good), rated.sparkSession, "preference-pairs")
    weights = np.zeros(len(names))
    for _ in range(30):
        gradient, curvature = loss_slopes(pairs, weights)
        step = np.linalg.solve(curvature + ridge * np.eye(len(names)), gradient + ridge * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    model = PreferenceModel(centre, (weights / scale).tolist(), 0.0)
    preferences = rated.select(model.preference([F.col(c) for c in names]).alias("p"))
    # The middle of the last bad document's share of the ranks, so that rounding does not lead to the next rank.
    highest_bad = exact_quantiles(preferences, ["p"], (facts.n - facts.good - 0.5) / facts.n)["p"]
    next_above = preferences.where(F.col("p") > highest_bad).agg(F.min("p")).first()[0]
    # Between two documents, so that rounding moves none over the threshold.
    threshold = highest_bad if next_above is None else (highest_bad + next_above) / 2
    return PreferenceModel(model.centre, model.weights, threshold)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels the model never sees: a quarter of all, by id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2


def train_classifier(docs: DataFrame, labels: DataFrame) -> PreferenceModel:
    """A model from all labelled documents that are not held out.

    If there are none, the model accepts every document.
    """
    open_id = F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    marked = (labels.where(open_id & F.col("quality").isin(0, 1)).groupBy("doc_id")
              .agg((F.max("quality") == 1).alias("is_good")))
    # Texts are counted where they lie; only the counts meet the labels.
    counted = add_text_stats(docs.select("doc_id", "text").where(open_id), drop_text=True)
    values = [f.cast("double").alias(f"f{i}") for i, f in enumerate(features({s: F.col(s) for s in STATS}))]
    rated = counted.select("doc_id", *values).join(marked, "doc_id")
    prepare(docs)
    return fit_preferences(materialize(rated, docs.sparkSession, "rated-documents"))


def score_documents(docs: DataFrame, model: PreferenceModel, drop_text: bool = False) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``ACCEPT`` on); only the text decides.

    Null and empty texts are scored as texts without words.  Repeated rows score alike,
    an empty table gives no rows, and columns of these two names are replaced.
    """
    rated = add_text_stats(docs, drop_text=drop_text)
    scored = rated.withColumn("score", model.score({s: F.col(s) for s in STATS}))
    return scored.drop(*STATS).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
