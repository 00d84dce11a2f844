"""Group near-duplicate documents with order-preserving MinHash.

A text is its sequence of five-word shingles, each labelled with its occurrence.  A sketch
takes the few shingles with the smallest hashes and keeps them in text order, so texts
share a sketch if they share these shingles in the same order.  Texts that share a sketch
are candidates; an alignment inside a band then decides how much of the two sequences
matches in order.  A text first meets the leader of each of its groups, the one that shares
most sketches with others, as an original does among its copies.  The pairs that this
leaves open are narrowed by a bound that never rules out a copy, and then aligned too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from harborline.llm.arrow import add_columns
from harborline.llm.components import connected_components
from harborline.operators.joins import skew_safe_join
from harborline.session import materialize

SHINGLE_WORDS = 5
SKETCHES = 16
SHINGLES_PER_SKETCH = 3
#: 64-bit words of a text's parity bits.
PARITY_WORDS = 64
#: The unique number of a row of documents while they are compared.
ROW = "__row"

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORD = re.compile(r"\w+")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the occurrence-labelled shingles, in text order; a shorter text is one shingle."""
    from xxhash import xxh64_intdigest

    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = {w: xxh64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    keys = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        keys = _mixed(keys * _PRIME + hashes[i:i + count])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    if not new.all():
        first = np.maximum.accumulate(np.where(new, np.arange(count), 0))
        keys[order] = _mixed(ordered + (np.arange(count) - first).astype(np.uint64) * _PRIME)
    return keys


@lru_cache(maxsize=8)
def _seeds(sketches: int) -> np.ndarray:
    return _mixed(np.arange(1, sketches + 1, dtype=np.uint64) * _PRIME)


def order_sketches(keys: np.ndarray, sketches: int = SKETCHES, picked: int = SHINGLES_PER_SKETCH) -> list[int]:
    """One number per sketch, from its ``picked`` smallest shingles in text order."""
    if not len(keys):
        return []
    picked = min(picked, len(keys))
    out = _seeds(sketches).copy()
    for i, seed in enumerate(_seeds(sketches)):
        ranked = _mixed(keys ^ seed)
        places = np.sort(np.argpartition(ranked, picked - 1)[:picked])
        for key in keys[places]:
            out[i:i + 1] = _mixed(out[i:i + 1] * _PRIME + key)
    return out.view(np.int64).tolist()


def parities(keys: np.ndarray) -> list[int]:
    """Whether each of ``64 * PARITY_WORDS`` cells holds an odd number of the shingles, as bits.

    Two texts differ in at least as many shingles as their bits do.
    """
    cells = np.bincount((keys % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits(cells % 2 == 1).view(np.int64).tolist()


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles of both texts that align in order, over all of both; 0 where it can't reach ``least``.

    Sequences this similar differ in so few shingles that an aligned pair lies inside a
    band around the diagonal.  Labelled shingles are unique, so the longest alignment is
    the longest increasing run of matching places.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = (1 - least) / (1 + least) * (len(a) + len(b))
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= band
    order = np.argsort(in_a[near])
    places = in_b[near][order]
    if len(places) < least * max(len(a), len(b)):
        return 0.0
    matched = len(places)
    if matched > 1 and (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        matched = len(ends)
    return matched / (len(a) + len(b) - matched)


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs``, stored, with a unique number in each row."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), docs.sparkSession, "numbered-documents")


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(ROW, text_key, sketches); ``text_key`` is an exact key of the whole text."""
    def make():
        return lambda texts: [[order_sketches(shingles(t)) for t in texts]]

    keyed = docs.select(ROW, F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    return add_columns(keyed, ["text"], StructType([StructField("sketches", ArrayType(LongType(), False))]), make,
                       drop=["text"])


def shared_sketches(copies: DataFrame) -> DataFrame:
    """(rep, sketch, size) of the sketches that several texts have."""
    posted = copies.select("rep", F.explode("sketches").alias("sketch")).distinct()
    sizes = posted.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    return posted.join(sizes, "sketch")


def candidate_pairs(posted: DataFrame) -> DataFrame:
    """(a, b) with a < b: each member of a sketch's group with its leader and its lowest member.

    The leader is the member whose sketches have the most members in all.  The number of
    pairs is linear in the size of a group, whatever that size is; ``remaining_pairs`` adds
    those that their links leave open.
    """
    fame = posted.groupBy("rep").agg(F.sum("size").alias("fame"))
    chosen = posted.join(fame, "rep").groupBy("sketch").agg(
        F.max(F.struct("fame", (-F.col("rep")).alias("rep"))).alias("leader"), F.min("rep").alias("low"))
    met = posted.join(chosen, "sketch").select("rep", F.explode(F.array(-F.col("leader.rep"), "low")).alias("other"))
    return met.where("rep <> other").select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b")).distinct()


def parity_bits(texts: DataFrame) -> DataFrame:
    """(rep, shingles, p0, p1, ...) of the texts ``rep, text``: their number of shingles and their parity bits."""
    fields = StructType([StructField("bits", ArrayType(LongType(), False)), StructField("shingles", LongType())])

    def make():
        def read(batch: list) -> list:
            keys = [shingles(t) for t in batch]
            return [[parities(k) for k in keys], [len(k) for k in keys]]

        return read

    return add_columns(texts, ["text"], fields, make, drop=["text"]).select(
        "rep", "shingles", *[F.col("bits")[i].alias(f"p{i}") for i in range(PARITY_WORDS)])


def remaining_pairs(posted: DataFrame, docs: DataFrame, classes: DataFrame, met: DataFrame, least: float) -> DataFrame:
    """(a, b) with a < b: texts that share a sketch but no class, have not met, and may align by ``least``.

    Of two classes one is not the largest of the sketch, so members outside the largest
    meet all others.  A pair comes up once, at the lowest sketch that both texts have.
    """
    spark = posted.sparkSession
    rated = posted.join(classes.withColumnRenamed("node", "rep"), "rep", "left").select(
        "sketch", "rep", F.coalesce("component", "rep").alias("class_id"))
    sizes = rated.groupBy("sketch", "class_id").agg(F.count("*").alias("rows"))
    mixed = (sizes.groupBy("sketch").agg(F.max(F.struct("rows", "class_id")).alias("most"), F.count("*").alias("classes"))
             .where("classes > 1").select("sketch", F.col("most.class_id").alias("largest")))
    open_rows = materialize(rated.join(mixed, "sketch"), spark, "open-sketches")
    owned = open_rows.groupBy("rep").agg(F.collect_list("sketch").alias("sketches"))
    texts = docs.select(F.col(ROW).alias("rep"), "text").join(owned.select("rep").hint("merge"), "rep", "left_semi")
    members = materialize(open_rows.join(owned, "rep").join(parity_bits(texts), "rep"), spark, "open-members")
    others = members.where("class_id <> largest").select("sketch", *[F.col(c).alias(f"other_{c}") for c in members.columns
                                                                     if c not in ("sketch", "largest")])
    differing = sum((F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"other_p{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    most = (F.col("shingles") + F.col("other_shingles")) * F.lit((1 - least) / (1 + least)) + F.lit(1e-6)
    once = ((F.col("class_id") == F.col("largest")) | (F.col("rep") > F.col("other_rep"))) & (
        F.col("sketch") == F.array_min(F.array_intersect("sketches", "other_sketches")))
    pairs = (members.hint("merge").join(others, "sketch")
             .where((F.col("class_id") != F.col("other_class_id")) & (differing <= most) & once)
             .select(F.least("rep", "other_rep").alias("a"), F.greatest("rep", "other_rep").alias("b")))
    return pairs.join(met.hint("merge"), ["a", "b"], "left_anti")


def verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts align by at least ``least``."""
    spark = docs.sparkSession
    needed = pairs.select(F.explode(F.array("a", "b")).alias(ROW)).distinct()
    # Merge joins at every size: the ids grow with the documents, so they are never broadcast.
    texts = materialize(docs.select(ROW, "text").join(needed.hint("merge"), ROW, "left_semi"), spark, "candidate-texts")
    side = lambda name: texts.select(F.col(ROW).alias(name), F.col("text").alias(f"text_{name}")).hint("merge")
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    fields = StructType([StructField("near", BooleanType())])

    def make():
        read = lru_cache(maxsize=256)(shingles)
        return lambda xs, ys: [[aligned_share(read(x), read(y), least) >= least for x, y in zip(xs, ys)]]

    return add_columns(both, ["text_a", "text_b"], fields, make, drop=["text_a", "text_b"]).where("near").select("a", "b")


def classes_of_texts(numbered: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """(text_key, rep, class_row) of each different text: its lowest row, and the lowest of its class."""
    spark = numbered.sparkSession
    copies = materialize(prints.groupBy("text_key").agg(F.min(ROW).alias("rep"), F.first("sketches").alias("sketches")),
                         spark, "different-texts")
    posted = materialize(shared_sketches(copies), spark, "posted-sketches")
    pairs = materialize(candidate_pairs(posted), spark, "candidate-pairs")
    classes = materialize(connected_components(verified(pairs, numbered, least)), spark, "linked-texts")
    remaining = materialize(remaining_pairs(posted, numbered, classes, pairs, least), spark, "remaining-pairs")
    if not remaining.isEmpty():
        known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        classes = connected_components(verified(remaining, numbered, least).unionByName(known))
    return (copies.select("text_key", "rep").join(classes, F.col("rep") == F.col("node"), "left")
            .select("text_key", "rep", F.coalesce("component", "rep").alias("class_row")))


def group_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every document: equal class ids mark copies of one text.

    ``docs`` holds doc_id and text.  Documents are linked if their texts are equal, or if
    at least ``least`` of their shingles align in order; linked documents, also through
    others, form a class, named by its smallest doc_id.  Null and empty texts count as
    copies of each other, texts without a word only as copies of equal texts.  Rows with a
    null doc_id get a null class, a repeated doc_id gives a row for each, other columns
    are not returned, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    numbered = number_rows(docs.select("doc_id", "text"))
    prints = materialize(sketch_documents(numbered), spark, "sketches")
    of_text = materialize(classes_of_texts(numbered, prints, least), spark, "text-classes")
    # Copies of one text may be a large share of all rows, so their key is split.
    keyed = prints.select(ROW, "text_key").join(numbered.select(ROW, "doc_id").hint("merge"), ROW)
    placed = materialize(skew_safe_join(keyed, of_text.select("text_key", "class_row"), ["text_key"], spread_by=[ROW]),
                         spark, "placed-documents")
    names = placed.groupBy("class_row").agg(F.min("doc_id").alias("class_id"))
    named = skew_safe_join(placed.select("doc_id", ROW, "class_row"), names, ["class_row"], spread_by=[ROW])
    return named.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of each class of near copies, with all its columns.

    Exactly one row stays, also of rows that are equal in all columns, share a doc_id or
    have none.
    """
    numbered = number_rows(docs)
    prints = materialize(sketch_documents(numbered), docs.sparkSession, "sketches")
    kept = classes_of_texts(numbered, prints, least).where("rep = class_row").select(F.col("rep").alias(ROW))
    return numbered.join(kept.hint("merge"), ROW, "left_semi").select(*[f"`{c}`" for c in docs.columns])
