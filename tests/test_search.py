"""Chunking, exact k-NN and hashed-term answers against brute force."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pytest

from harborline import jobs
from tests.conftest import data_dir


def _vector(text):
    v = np.zeros(64)
    for tok in re.findall(r"[^\W_]+", (text or "").lower()):
        v[zlib.crc32(tok.encode("utf-8")) % 64] += 1
    return v


@pytest.mark.parametrize("folder_name", ["sf0.001"])
def test_hashed_answers_match_brute_force(spark, folder_name):
    folder = data_dir(folder_name)
    answers = {r["question_id"]: r for r in jobs.policy_question_answers_hashed(spark, folder).collect()}
    chunks = jobs.policy_chunks(spark, folder).collect()
    keys = [(r["policy_number"], r["chunk_no"]) for r in chunks]
    texts = {(r["policy_number"], r["chunk_no"]): r["chunk"] for r in chunks}
    X = np.stack([_vector(texts[k]) for k in keys])
    questions = spark.read.parquet(f"{folder}/policy_questions.parquet").collect()
    assert len(answers) == len(questions)
    for q in questions:
        d = ((X - _vector(q["question"])) ** 2).sum(axis=1)
        best = sorted(zip(d, keys))[:5]
        ids = sorted({k[0] for _, k in best})
        context = "\n\n".join(texts[k] for _, k in best)
        expected = f"Answer based on policies [{', '.join(map(str, ids))}]: {context[:200]}..."
        got = answers[q["question_id"]]
        assert got["answer"] == expected
        assert got["source_policies"] == ",".join(map(str, ids))
        assert abs(got["confidence_score"] - 1 / (1 + np.mean([x for x, _ in best]))) < 1e-9


def test_supplied_encoder_path_gives_the_same_answers(spark):
    folder = data_dir("sf0.001")
    native = {r["question_id"]: (r["answer"], r["source_policies"], r["confidence_score"])
              for r in jobs.policy_question_answers_hashed(spark, folder).collect()}
    supplied = {r["question_id"]: (r["answer"], r["source_policies"], r["confidence_score"])
                for r in jobs.policy_question_answers(spark, folder).collect()}
    assert native == supplied
