"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it stored, so a failed run repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harborline.llm import classifier, neardup, packing, rules
from harborline.plans.feeds import read_table
from harborline.session import materialize


def _apart(docs: DataFrame, *needed: str) -> DataFrame:
    """The text and ``needed``, and all other columns under private names while a stage adds columns of its own."""
    others = [F.col(f"`{c}`").alias(f"__kept{i}") for i, c in enumerate(docs.columns) if c != "text"]
    return docs.select("text", *needed, *others)


def _restored(judged: DataFrame, docs: DataFrame) -> DataFrame:
    return judged.select(*[F.col("text" if c == "text" else f"__kept{i}").alias(c) for i, c in enumerate(docs.columns)])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with all their columns, whatever these are called.

    Null and empty texts are rejected, repeated rows judged alike.
    """
    judged = rules.judge_documents(_apart(docs, "doc_id", "lang"), read_table(spark, sf_dir, "labels"))
    return _restored(judged.where("kept"), docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with all their columns, whatever these are called.

    Repeated rows are judged alike; without labels every document is accepted.
    """
    model = classifier.train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return _restored(classifier.score_documents(_apart(docs), model).where(F.col("predicted") == 1), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, also of rows that are equal in every column or have no id."""
    return neardup.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the pieces of documents with their token ids.

    A null text counts as empty, repeated rows are packed each, and other columns are left out.
    """
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
