"""Policy search: policy documents, chunks, vectors, nearest chunks and template answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.functions.columns import plain_number_text
from harborline.operators.nearest import knn_search
from harborline.operators.retrieval import (
    HashedTermEncoder, assemble_answers, chunk_words, embed_text, with_hashed_vector,
)

CHUNK_WORDS = 200
TOP_K = 5
ANSWER_PREVIEW_CHARS = 200
ANSWER_COLUMNS = ("question_id", "question", "answer", "confidence_score", "source_policies", "timestamp")


def _shown(c: Column) -> Column:
    """A value as document text; NULL reads ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def policy_documents(dim_policy: DataFrame) -> DataFrame:
    """One short text document per policy, in a fixed template of labelled lines."""
    n = _shown(F.col("policy_number"))
    b = _shown(F.date_format("policy_bind_date", "yyyy-MM-dd"))
    s = _shown(F.col("policy_state"))
    c = _shown(F.col("policy_csl"))
    d = _shown(F.col("policy_deductable"))
    u = _shown(F.col("umbrella_limit"))
    p = _shown(plain_number_text("policy_annual_premium"))
    r = _shown(F.col("car_id"))
    k = _shown(F.col("customer_id"))
    # The document lines, in order; the text starts and ends with a newline.
    lines = [
        F.concat(F.lit("Policy Number: "), n), F.lit(""),
        F.concat(F.lit("This policy was issued on "), b, F.lit(" in the state of "), s, F.lit(".")), F.lit(""),
        F.lit("Coverage Details:"),
        F.concat(F.lit("- Combined Single Limit (CSL): "), c),
        F.concat(F.lit("- Deductible Amount: "), d),
        F.concat(F.lit("- Umbrella Coverage Limit: "), u), F.lit(""),
        F.lit("Financial Details:"),
        F.concat(F.lit("- Annual Premium: "), p), F.lit(""),
        F.lit("Associations:"),
        F.concat(F.lit("- Car ID linked to this policy: "), r),
        F.concat(F.lit("- Customer ID owning this policy: "), k), F.lit(""),
        F.lit("Summary:"),
        F.concat(F.lit("This is a "), c, F.lit(" policy in "), s, F.lit(" with a deductible of "), d,
                 F.lit(" and an annual premium of "), p, F.lit(".")),
    ]
    text = F.concat(F.lit("\n"), F.concat_ws("\n", *lines), F.lit("\n"))
    return dim_policy.select("policy_number", text.alias("text"))


def policy_chunks(documents: DataFrame) -> DataFrame:
    """Chunks of at most 200 words per policy document."""
    return chunk_words(documents, "text", ["policy_number"], CHUNK_WORDS, with_counts=False)


def hashed_vectors(df: DataFrame, text_col: str, out_col: str = "vector") -> DataFrame:
    """Attach the Spark-native hashed-term vector of ``text_col``."""
    return with_hashed_vector(df, text_col, out_col)


def encoded_vectors(df: DataFrame, text_col: str, encoder=None, out_col: str = "vector") -> DataFrame:
    """Attach vectors from a caller-supplied batch encoder (default: the hashed-term encoder)."""
    return embed_text(df, text_col, encoder or HashedTermEncoder(), out_col)


def answer_questions(questions: DataFrame, chunk_vectors: DataFrame, question_vectors: DataFrame,
                     now: Column | None = None) -> DataFrame:
    """Answers from the five nearest chunks of each question (ties: policy number, chunk number)."""
    hits = knn_search(question_vectors.select(F.col("question_id").alias("query_id"), "vector"),
                      chunk_vectors.select("policy_number", "chunk_no", "vector"),
                      k=TOP_K, key_cols=("policy_number", "chunk_no"))
    texts = chunk_vectors.select("policy_number", "chunk_no", "chunk")
    hits = hits.join(texts, ["policy_number", "chunk_no"], "left")
    answers = assemble_answers(hits, "policy_number", "chunk", ANSWER_PREVIEW_CHARS)
    return (questions.join(answers, questions["question_id"] == answers["query_id"], "left")
                     .select("question_id", "question", "answer", "confidence_score", "source_policies",
                             (now if now is not None else F.current_timestamp()).alias("timestamp")))


def query_log_rows(answers: DataFrame) -> DataFrame:
    """Rows of the question history table."""
    return answers.select("question", "answer", "confidence_score", "source_policies", "timestamp")
