"""Encode and decode texts with the pieces of a SentencePiece vocabulary.

An Aho-Corasick automaton over all pieces reads a word once.  At each position its output
links list the pieces that end there; each extends the best path up to its own start, and
the best score at the position is kept.

In a unigram vocabulary the scores are log-probabilities, and the path of the highest sum
is the segmentation.  In a BPE vocabulary they rank merges.  There a path counts only if the
merges would leave the joint between its last two pieces alone, which makes the surviving
path the same segmentation that merging pair by pair gives.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from harborline.llm.arrow import add_columns

SPACE = "▁"
#: Bytes of words and their ids remembered by one worker; the older half goes when they are more.
REMEMBERED_BYTES = 80_000_000
#: What a remembered word takes beside its characters and ids, about.
ENTRY_BYTES = 160
#: Joints between pieces remembered by one worker.
REMEMBERED_JOINTS = 1_000_000

#: How far an unknown character scores below the worst piece of a unigram vocabulary.
UNKNOWN_PENALTY = 10.0

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_MARKS = "\n" + re.escape(string.punctuation)
_WORDS = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
#: A word's runs of punctuation and of other characters.
_PARTS = re.compile(f"{SPACE}*[{_MARKS}]+|{SPACE}*[^{SPACE}{_MARKS}]+|{SPACE}+")
_MIXED = re.compile(f"(?=([{_MARKS}][^{SPACE}{_MARKS}]|[^{SPACE}{_MARKS}][{_MARKS}]))")


def default_model() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Segments words and joins pieces; the model file is read for its vocabulary and its text clean-up only."""

    def __init__(self, model: str, remembered: int = REMEMBERED_BYTES):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        vocabulary = SentencePieceProcessor(model_file=model)
        settings = ModelProto.FromString(vocabulary.serialized_model_proto())
        kinds = {TrainerSpec.UNIGRAM: self._best_path, TrainerSpec.BPE: self._merge_path}
        cleaned = settings.normalizer_spec
        if settings.trainer_spec.model_type not in kinds or not cleaned.add_dummy_prefix:
            raise ValueError(f"{model} is neither a unigram nor a BPE vocabulary that starts texts with a space")
        #: Ids of a part of a word, by the kind of vocabulary.
        self._ids_of = kinds[settings.trainer_spec.model_type]
        self._clean = vocabulary.normalize if cleaned.precompiled_charsmap or cleaned.remove_extra_whitespaces else None
        self._unknown = vocabulary.unk_id()
        self._scores: dict[str, float] = {}
        self._pieces: list[str] = []
        self._bytes = [self._unknown] * 256
        self._spelled: list[bytes] = []
        self._automaton = ahocorasick.Automaton()
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            self._pieces.append(piece)
            if vocabulary.is_byte(i):
                value = int(_BYTE_PIECE.fullmatch(piece)[1], 16)
                self._bytes[value] = i
                self._spelled.append(bytes([value]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self._spelled.append(b"")
            else:
                self._spelled.append(piece.replace(SPACE, " ").encode())
                self._scores[piece] = vocabulary.get_score(i)
                self._automaton.add_word(piece, (i, len(piece), self._scores[piece]))
        self._automaton.make_automaton()
        self._spells_bytes = any(map(vocabulary.is_byte, range(len(self._pieces))))
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        #: Whether some piece goes on after a space, so that texts can't be cut into words.
        self._crosses_words = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._scores)
        #: Pairs of punctuation and another character that some piece holds; words with one are not cut.
        self._mixed = re.compile("|".join(sorted({re.escape(pair) for piece in self._scores
                                                  for pair in _MIXED.findall(piece)})) or r"(?!)")
        #: Whether a joint stays, by the left piece times the number of pieces plus the right one.
        self._joints: dict[int, bool] = {}
        self._remembered = remembered
        self._held = 0
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}
        first = [spelled[1:] if spelled.startswith(b" ") else spelled for spelled in self._spelled]
        #: What each piece spells, then what each spells as the first of a text.
        self._spellings = pa.array(self._spelled + first, pa.large_binary())

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the leftmost pair that forms the best piece."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(self._scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, at = max(scored)
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _stays(self, joint: int) -> bool:
        """Whether merging leaves the joint between two pieces; the left one is -1 at a word's start."""
        if len(self._joints) > REMEMBERED_JOINTS:
            self._joints.clear()
        pieces = [self._pieces[i] for i in divmod(joint, len(self._pieces)) if i >= 0]
        stays = self._joints[joint] = self._merged("".join(pieces)) == pieces
        return stays

    def _segment(self, run: str) -> list[int] | None:
        """Piece ids of a run, or None if a character of it is no piece."""
        length = len(run)
        best: list[float | None] = [0.0] + [None] * length
        last = [-1] * (length + 1)
        start_of = [0] * (length + 1)
        joints, pieces = self._joints, len(self._pieces)
        for end, (piece, size, score) in self._automaton.iter(run):
            end += 1
            # Merging leaves one way to reach a position, so its first score is its best.
            if best[end] is None and (before := best[end - size]) is not None:
                joint = last[end - size] * pieces + piece
                if joints[joint] if joint in joints else self._stays(joint):
                    best[end], last[end], start_of[end] = before + score, piece, end - size
        if best[length] is None:
            return None
        ids = []
        while length:
            ids.append(last[length])
            length = start_of[length]
        return ids[::-1]

    def _spelled_out(self, char: str) -> list[int]:
        """Ids of a character without a piece: its bytes, or one unknown piece if the vocabulary has none for them."""
        return [self._bytes[b] for b in char.encode(errors="replace")] if self._spells_bytes else [self._unknown]

    def _merge_path(self, part: str) -> list[int]:
        """Piece ids that merging gives; characters without a piece are spelled out."""
        ids = self._segment(part)
        if ids is None:
            ids, run = [], 0
            for i, char in enumerate(part):
                if char not in self._scores:
                    ids += self._segment(part[run:i]) + self._spelled_out(char)
                    run = i + 1
            ids += self._segment(part[run:])
        return ids

    def _best_path(self, part: str) -> list[int]:
        """Piece ids with the highest sum of scores; of equal sums, the one with the longer last piece."""
        length = len(part)
        best = [0.0] + [-np.inf] * length
        last = [self._unknown] * (length + 1)
        start_of = [0] * (length + 1)
        settled = 0

        def settle(position: int) -> None:
            """Let an unknown character end at each place up to ``position``, where this is better."""
            nonlocal settled
            while settled < position:
                settled += 1
                if (total := best[settled - 1] + self._unknown_score) > best[settled]:
                    best[settled], last[settled], start_of[settled] = total, self._unknown, settled - 1

        for at, (piece, size, score) in self._automaton.iter(part):  # at each place, longer pieces come first
            settle(at)
            start = at + 1 - size
            if (total := best[start] + score) > best[at + 1]:
                best[at + 1], last[at + 1], start_of[at + 1] = total, piece, start
        settle(length)
        steps = []
        while length:
            start = start_of[length]
            steps.append(self._spelled_out(part[start]) if last[length] == self._unknown else [last[length]])
            length = start
        return [piece for step in reversed(steps) for piece in step]

    def _part(self, part: str) -> bytes:
        return array("i", self._ids_of(part)).tobytes()

    def _remember(self, key: str, ids: bytes) -> None:
        self._known[key] = ids
        self._held += ENTRY_BYTES + len(ids) + len(key) * (1 if key.isascii() else 4)

    def word(self, word: str) -> bytes:
        """Ids (32-bit) of one word with its leading space, which is cut at punctuation where no piece crosses."""
        parts = [word] if self._mixed.search(word) else _PARTS.findall(word)
        if len(parts) == 1:
            return self._part(word)
        # A part with the leading space is a word itself; no word holds a space, so " " marks the other parts.
        return b"".join(self._recalled(part[1:] if part[0] == SPACE else " " + part, part) for part in parts)

    def _recalled(self, key: str, part: str) -> bytes:
        """Ids of a part of a word, remembered under ``key``."""
        ids = self._known.get(key)
        if ids is None:
            ids = self._known_before.get(key) or self._part(part)
            self._remember(key, ids)
        return ids

    def _words(self, text: str) -> list[str]:
        """The words of a text without their leading space; of a run of spaces, the others belong to the word after it."""
        if self._clean:
            return _WORDS.findall(self._clean(text))
        words = text.split(" ")
        return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if "" in words or SPACE in text else words

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, dtype=np.int32)
        if self._crosses_words:
            whole = self._clean(text) if self._clean else SPACE + text.replace(" ", SPACE)
            return self._joined([self._part(whole)])
        words = self._words(text)
        if 2 * self._held > self._remembered:  # words still in use are taken over one by one
            # One very long text may hold more than all that is to be remembered.
            self._known_before = self._known if self._held <= self._remembered else {}
            self._known, self._held = {}, 0
        known, before = self._known, self._known_before
        for word in set(words).difference(known):
            if word not in known:  # it may have come up as a part of another
                self._remember(word, before.get(word) or self.word(SPACE + word))
        return self._joined(map(known.__getitem__, words))

    def _joined(self, parts: Iterable[bytes]) -> np.ndarray:
        """All ids in a row; without pieces for bytes, a run of unknown characters is one unknown piece."""
        ids = np.frombuffer(b"".join(parts), dtype=np.int32)
        if self._spells_bytes or len(ids) < 2:
            return ids
        again = (ids[1:] == self._unknown) & (ids[:-1] == self._unknown)
        return ids[np.concatenate(([True], ~again))]

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The text that each list of ids spells; invalid bytes are replaced, null stays null."""
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        ids = rows.flatten().to_numpy().astype(np.int64)
        ids[ends[:-1][sizes > 0]] += len(self._spelled)
        spelled = self._spellings.take(pa.array(ids))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), spelled), pa.scalar(b"", pa.large_binary()))
        joined = pc.if_else(rows.is_valid(), joined, None)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([None if t is None else t.decode(errors="replace") for t in joined.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def _codec(model: str) -> PieceCodec:
    """The codec of this Python worker, with the words it has met in earlier tasks."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, text: str = "text", model: str | None = None, ids: str = "piece_ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the array ``ids`` of piece ids of each whole text.

    With ``decoded``, a string column of that name holds what the ids spell, as
    ``decode_ids`` gives it, without a second pass through Python.  A null text gives null,
    an empty one an empty array.  Other columns stay, except those named like an added
    one, which are replaced.
    """
    model = model or default_model()
    numbers = pa.list_(pa.field("element", pa.int32(), nullable=False))

    def make():
        codec = _codec(model)

        def encode(texts: pa.Array) -> list[pa.Array]:
            rows = pa.array([None if t is None else codec.encode(t) for t in texts.to_pylist()], numbers)
            return [rows, codec.decode(rows)] if decoded else [rows]

        return encode

    added = StructType([StructField(ids, ArrayType(IntegerType(), False))])
    if decoded:
        added = added.add(decoded, StringType())
    return add_columns(docs, [text], added, make, as_arrow=True)


def decode_ids(docs: DataFrame, ids: str = "piece_ids", model: str | None = None, text: str = "decoded") -> DataFrame:
    """``docs`` with the string ``text`` that the piece ids spell.

    Null ids give null.  The text equals the encoded one, but for U+2581, which the
    vocabulary uses for a space and which comes back as one.
    """
    model = model or default_model()

    def make():
        codec = _codec(model)
        return lambda rows: [codec.decode(rows)]

    return add_columns(docs, [ids], StructType([StructField(text, StringType())]), make, as_arrow=True)
