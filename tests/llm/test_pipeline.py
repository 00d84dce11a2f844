"""The corpus pipeline over a small made-up corpus with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_words long, kept string, score double, class_id long"


def made_up_rows():
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(900)]

    def text():
        return " ".join(" ".join(draw.choices(vocabulary, k=9)).capitalize() + "." for _ in range(12))

    rows = [(i, text(), "en", "made up", -1, "original", 0.5, 99) for i in range(60)]
    copied = rows[0][1]
    rows += [(0, copied, "en", "made up", -1, "original", 0.5, 99), (70, copied, None, None, -1, "original", 0.5, 99),
             (None, copied, "en", None, -1, "original", 0.5, 99), (None, text(), None, None, -1, "original", 0.5, 99)]
    junk = [(100 + i, "$$ WIN!!! " * 30, "en", "made up", -1, "original", 0.5, 99) for i in range(20)]
    empty = [(200, None, "en", None, None, None, None, None), (201, "", "en", None, None, None, None, None)]
    return rows, junk, empty


def test_all_stages(spark, tmp_path):
    good, junk, empty = made_up_rows()
    docs = spark.createDataFrame(good + junk + empty, COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(100 + i, 0, 0) for i in range(0, 20, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    found = kept.collect()
    assert {(r.n_words, r.kept, r.score, r.class_id) for r in found} == {(-1, "original", 0.5, 99)}
    texts = [r.text for r in found]
    good_texts = {r[1] for r in good}
    assert len(texts) == len(set(texts)) and set(texts) <= good_texts and len(texts) >= 0.6 * len(good_texts)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= {r[0] for r in good} and packed.count() == len(texts)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
