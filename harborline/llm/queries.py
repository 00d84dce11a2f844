"""The corpus operators applied to the tables of a corpus folder, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.llm import (chat, classifier, exactsearch, neardup, neighbours, packing, pages, repair, rules,
                            sentencepiece, sharding, urls, whitening)
from harborline.plans.feeds import read_table
from harborline.session import use_utc

#: (verdict, host, path) of the address rules.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text again."""
    encoded = sentencepiece.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), decoded="decoded")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (F.col("decoded") == F.col("text")).alias("round_trip"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts lie side by side in their order."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"))
    placed = sharding.shard_by_bytes(sized, "size", ["content", "doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    extracted = pages.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation read back from its formatted text, as counts and digests."""
    return chat.read_back(chat.format_conversations(turns))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the base rules and the certified cutoffs keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = rules.judge_documents(docs, _table(spark, folder, "labels"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lang")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.search(neighbours.build_index(vectors), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, from preferences between labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = classifier.train_classifier(docs, _table(spark, folder, "labels"))
    scored = classifier.score_documents(docs, model, drop_text=True)
    return scored.select("doc_id", classifier.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return neardup.group_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    judged = urls.filter_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits")


def exact_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every vector whose id is divisible by 20, in 64ths."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", exactsearch.fixed_point(F.col("embedding"), 64).alias("vector"))
    return exactsearch.search_exactly(vectors, F.col("vec_id") % 20 == 0)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What the cheapest repair of each conversation changes, as counts, edits and a digest."""
    return repair.summarise_repairs(repair.repair_turns(turns), conversations)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of every embedding, in 1024ths, at unit variance."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", exactsearch.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector"))
    return whitening.whiten(vectors)
