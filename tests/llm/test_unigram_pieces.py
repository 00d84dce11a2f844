"""Unigram vocabularies and the memory of the piece codec, against the library itself."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from harborline.llm import sentencepiece

#: Log-probabilities of a small vocabulary written for these tests.
SCORES = {"▁": -3.1, "a": -4.3, "b": -4.9, "c": -5.2, "n": -4.1, "▁a": -3.7, "▁ban": -6.9, "an": -4.6, "ana": -6.13,
          "ban": -7.4, "▁banana": -14.2, "na": -5.57, "nab": -8.8, ".": -3.3, "中": -7.7, "中文": -9.9, "\n": -5.9}


def vocabulary(path, spells_bytes: bool, crossing: dict | None = None, squeezes: bool = False) -> str:
    model = ModelProto()
    add = lambda piece, score, kind: model.pieces.add(piece=piece, score=score, type=kind)
    kinds = ModelProto.SentencePiece
    add("<unk>", 0, kinds.UNKNOWN)
    for value in range(256 if spells_bytes else 0):
        add(f"<0x{value:02X}>", 0, kinds.BYTE)
    for piece, score in (SCORES | (crossing or {})).items():
        add(piece, score, kinds.NORMAL)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = spells_bytes
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    path.write_bytes(model.SerializeToString())
    return str(path)


def texts() -> list[str]:
    draw = random.Random(3)
    made = ["".join(draw.choices("aabbnncc  .é中文\n", k=draw.randint(1, 60))) for _ in range(400)]
    return made + ["", " ", "   ", "éé é", "banana bananab", "a" * 5000, "中文" * 3000]


@pytest.mark.parametrize("options", [{"spells_bytes": True}, {"spells_bytes": False},
                                     {"spells_bytes": True, "crossing": {"n▁b": -2.3}},
                                     {"spells_bytes": False, "squeezes": True}])
def test_unigram_ids_equal_the_library(tmp_path, options):
    model = vocabulary(tmp_path / "unigram.model", **options)
    library, codec = SentencePieceProcessor(model_file=model), sentencepiece.PieceCodec(model)
    for text in texts():
        assert codec.encode(text).tolist() == library.encode(text), text[:60]


def test_remembered_words_are_limited_by_bytes(tmp_path):
    codec = sentencepiece.PieceCodec(vocabulary(tmp_path / "unigram.model", True), remembered=200_000)
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices("中文ab", k=2000))
        first = codec.encode(text).tolist()
        assert codec.encode(text).tolist() == first
        held = sum(4 * len(word) + len(ids) for store in (codec._known, codec._known_before) for word, ids in store.items())
        assert held <= 250_000


def test_unigram_texts_in_a_table(spark, tmp_path):
    model = vocabulary(tmp_path / "unigram.model", True)
    docs = spark.createDataFrame([(1, "banana ana"), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    got = sentencepiece.encode_texts(docs, model=model, decoded="back").orderBy("doc_id").collect()
    assert [r.back for r in got] == ["banana ana", None, "", ""]
    assert got[0].piece_ids == SentencePieceProcessor(model_file=model).encode("banana ana")
