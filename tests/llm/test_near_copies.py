"""Near-duplicate classes against an alignment of all pairs.  All texts are made up."""

from __future__ import annotations

import itertools
import random

from harborline.llm import neardup


def windows(text):
    """The five-word windows of a text, each with its occurrence."""
    words, seen, found = text.lower().split(), {}, []
    for i in range(len(words) - 4):
        window = tuple(words[i:i + 5])
        seen[window] = seen.get(window, 0) + 1
        found.append((window, seen[window]))
    return found


def share_in_order(a, b):
    """Windows of both that align in order, over all of both, by the textbook recurrence."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_classes_equal_alignment_of_all_pairs(spark):
    draw, rows = random.Random(4), []
    for group in range(14):
        original = [f"w{draw.randrange(3000)}" for _ in range(130)]
        for copy in range(1 if group < 4 else 5):
            words = list(original)
            for at in draw.sample(range(130), copy % 3):
                words[at] = f"n{draw.randrange(10 ** 6)}"
            rows.append(" ".join(words))
    draw.shuffle(rows)
    classes = list(range(len(rows)))
    read = [windows(t) for t in rows]
    for i, j in itertools.combinations(range(len(rows)), 2):
        if set(read[i]) & set(read[j]) and share_in_order(read[i], read[j]) >= 0.8:
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in neardup.group_near_duplicates(docs).collect()}
    assert len(set(classes)) < len(rows) - 30
    assert [got[i] for i in range(len(rows))] == classes


def test_one_row_of_each_class_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, 1, "a"), (1, text, 1, "a"), (2, text, 2, "b"), (None, text, 3, "c"), (1, "another text", 4, "d"),
            (None, None, 5, None), (7, "", 6, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rep long, sketches string")
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == ["", "another text", text]
    assert neardup.keep_one_of_each(docs.limit(0)).count() == 0
