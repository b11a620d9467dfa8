"""Token ids of whole batches of texts, for a word-level byte-pair tokenizer.

The tokenizer library decides what the ids are. Because its tokens never cross
from one run of letters, digit or run of other signs to the next, a batch's
distinct runs can be merged all at once with the tokenizer's own merge list,
which takes a tenth of the time. That holds for texts of ASCII characters and
Latin-1 letters without apostrophes; all others go to the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paceline.llm.words import hash_spans, text_bytes

_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_NONE = np.iinfo(np.int32).max


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SIGN, np.uint8)
    kinds[list(b" \t\n\r\x0b\x0c")] = _SPACE
    kinds[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
    kinds[list(b"0123456789")] = _DIGIT
    # 0xC3 leads the Latin-1 letters; an apostrophe may begin a contraction
    kinds[0x80:0xC0], kinds[0xC0:], kinds[0xC3], kinds[ord("'")] = _LETTER, _OTHER, _LETTER, _OTHER
    return kinds


def byte_signs() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BatchTokenizer:
    """Encodes columns of texts with a tokenizer file's vocabulary and merges."""

    def __init__(self, path: str) -> None:
        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        signs = byte_signs()
        self._inner = np.array([vocabulary[s] for s in signs], np.int64)
        self._final = np.array([vocabulary[s + end] for s in signs], np.int64)
        self._size = len(vocabulary)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in pairs], np.int64)
        self._rank = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._rank]
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._likely = np.zeros(1 << 20, bool)
        self._likely[self._slot(self._keys)] = True
        self._kinds = _byte_kinds()

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        """The place of each pair in the merge list, or _NONE."""
        out = np.full(len(keys), _NONE, np.int32)
        maybe = np.flatnonzero(self._likely[self._slot(keys)])
        at = np.minimum(np.searchsorted(self._keys, keys[maybe]), len(self._keys) - 1)
        true = self._keys[at] == keys[maybe]
        out[maybe[true]] = self._rank[at[true]]
        return out

    def _merge(self, tokens: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each run's first pair of lowest rank, again and again; returns tokens and their runs, by run."""
        done = []
        while len(tokens):
            ranks = np.full(len(tokens), _NONE, np.int32)
            inside = np.flatnonzero(run[1:] == run[:-1])
            ranks[inside] = self._ranks(tokens[inside] * self._size + tokens[inside + 1])
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(run)))
            open_ = lowest != _NONE
            done.append((tokens[~open_], run[~open_]))
            at = np.flatnonzero((ranks == lowest) & open_)
            at = at[np.diff(run[at], prepend=-1) != 0]
            tokens[at] = self._merged[ranks[at]]
            open_[at + 1] = False
            tokens, run = tokens[open_], run[open_]
        tokens, run = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (tokens, run)
        order = np.argsort(run, kind="stable")
        return tokens[order], run[order]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; none for null or empty texts."""
        data, offsets = text_bytes(texts)
        kinds = self._kinds[data]
        after = np.concatenate([[False], data[:-1] == 0xC3])
        # multiplication and division signs lie among the letters, and special tokens are cut out first
        odd = (kinds == _OTHER) | (after & ((data == 0x97) | (data == 0xB7))) | ((data == ord("|")) & np.concatenate([[False], data[:-1] == ord("<")]))
        strange = np.unique(np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1)

        upper = ((data >= 65) & (data <= 90)) | (after & (data >= 0x80) & (data <= 0x9E))
        folded = np.where(kinds == _SPACE, 0, data + 32 * upper.astype(np.uint8)).astype(np.uint8)
        begins = (kinds != _SPACE) & ((kinds == _DIGIT) | np.concatenate([[True], kinds[1:] != kinds[:-1]])[: len(kinds)])
        firsts = offsets[:-1][offsets[:-1] < len(data)]
        begins[firsts] = kinds[firsts] != _SPACE
        starts = np.flatnonzero(begins)
        if not len(starts):
            ids, first = np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        else:
            # a zero byte is a sign of its own, but no text that hashing could mix up with another
            _, sample, which = np.unique(hash_spans(folded + (kinds != _SPACE), starts), return_index=True, return_inverse=True)
            length = np.add.reduceat(kinds != _SPACE, starts, dtype=np.int64)[sample]
            begin = np.cumsum(length) - length
            run = np.repeat(np.arange(len(sample)), length)
            source = folded[np.arange(len(run)) - begin[run] + starts[sample][run]]
            tokens = self._inner[source]
            tokens[begin + length - 1] = self._final[source[begin + length - 1]]
            tokens, run = self._merge(tokens, run)
            begin = np.searchsorted(run, np.arange(len(sample) + 1))
            size = np.diff(begin)[which]
            place = np.cumsum(size) - size
            ids = tokens[np.arange(size.sum()) - np.repeat(place - begin[which], size)].astype(np.uint32)
            first = np.append(place, len(ids))[np.searchsorted(starts, offsets)]
        out = [ids[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
        rest = self._library.encode_batch_fast([texts[int(k)].as_py() for k in strange], add_special_tokens=False)
        for k, encoded in zip(strange, rest, strict=True):
            out[k] = np.array(encoded.ids, np.uint32)
        return out
