"""Token ids of whole texts under a byte-level BPE vocabulary.

A token never spans the place before a space that a visible character follows.  Texts
are cut there, each distinct word of a slice is encoded once, and the ids of all texts
are gathered from those of the words.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Splits a text before tokens are merged; the published pattern of this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space before white space or at the end: such texts are not cut into words.
_LOOSE_SPACE = r" [\t-\r\x{85}\p{Z}]| \z"

#: Names in a text that stand for one id of their own.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Characters whose words are encoded together.
SLICE_CHARS = 8_000_000


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, and names of special tokens to their own."""

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=SPECIAL_TOKENS)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._token_bytes[rank] = len(token)

    def _whole(self, text: str) -> bytes:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = pc.split_pattern(texts, " ")
        bounds = words.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        flat = words.flatten()
        firsts = flat.take(pa.array(bounds[:-1])).to_pylist()
        later = np.ones(len(flat), dtype=bool)
        later[bounds[:-1]] = False
        coded = flat.filter(pa.array(later)).dictionary_encode()
        if not len(coded):
            return [self._whole(w) for w in firsts]
        distinct = coded.dictionary
        ids = self._encoding.encode_to_numpy(" " + " ".join(distinct.to_pylist()), disallowed_special=()).astype("<u4", copy=False)
        word_ends = np.cumsum(pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends) + 1
        starts = np.concatenate(([0], ends[:-1]))
        which = coded.indices.to_numpy()
        counts = (ends - starts)[which]
        after = np.concatenate(([0], np.cumsum(counts)))
        gathered = ids[np.repeat(starts[which] - after[:-1], counts) + np.arange(after[-1])]
        text_ends = after[bounds - np.arange(len(bounds))]
        return [self._whole(first) + gathered[a:b].tobytes()
                for first, a, b in zip(firsts, text_ends[:-1], text_ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        start = chars = 0
        for i, text in enumerate(texts):
            chars += len(text)
            if chars >= SLICE_CHARS or i + 1 == len(texts):
                part = pa.array(texts[start:i + 1], type=pa.large_string())
                loose = pc.match_substring_regex(part, _LOOSE_SPACE).to_numpy(zero_copy_only=False)
                for name in SPECIAL_TOKENS:
                    loose = loose | pc.match_substring(part, name).to_numpy(zero_copy_only=False)
                for j in np.flatnonzero(loose):
                    out[start + j] = self._whole(texts[start + j])
                tidy = np.flatnonzero(~loose)
                if len(tidy):
                    for j, ids in zip(tidy, self._by_words(part.take(pa.array(tidy)))):
                        out[start + j] = ids
                start, chars = i + 1, 0
        return out
