"""Byte-pair encoding of texts by a vocabulary whose merges stop at the ends of words, and back.

A word starts as its single bytes.  The ranks of all neighbouring pairs stand in one contiguous array:
the lowest is found, its two parts become one, and the ranks beside it are looked up anew, until no pair
has a rank.  For words of a few letters nothing is faster.  Words of hundreds of bytes (text without
spaces) take the pairs from a heap instead, so that their time grows with their length only.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clientele.llm.words import slices

_NONE = 1 << 40
_SHORT = 512
_CACHED = 300_000


@dataclass
class Merges:
    """Symbols by id, the rank of each pair that merges, and the symbol that each rank makes."""

    symbols: list[str]
    rank: dict[tuple[int, int], int]
    made: list[int]
    ends: dict[int, int]
    inside: dict[int, int]
    words: regex.Pattern
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Merges:
        """Reads a tokenizer file (JSON) of the kind that drops white space and marks where words end."""
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        steps = [x["type"] for x in file["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not suffix or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is not a lower-case BPE vocabulary with word ends")
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        symbols = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for symbol, i in (vocab | special).items():
            symbols[i] = symbol
        # A printable byte is written as the character of its number, any other as one from 256 on.
        spare = count(256)
        signs = [chr(b) if chr(b).isprintable() and b != 32 else chr(next(spare)) for b in range(256)]
        return cls(symbols, {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(model["merges"])},
                   [vocab[a + b] for a, b in model["merges"]],
                   {b: vocab[s + suffix] for b, s in enumerate(signs)}, {b: vocab[s] for b, s in enumerate(signs)},
                   regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]), special)

    def merge(self, parts: list[int]) -> list[int]:
        """The symbols left when no neighbours merge any more; of equal ranks the leftmost goes first."""
        if len(parts) > _SHORT:
            return self._merge_long(parts)
        get = self.rank.get
        ranks = [get(pair, _NONE) for pair in zip(parts, parts[1:])]
        while ranks and (low := min(ranks)) < _NONE:
            i = ranks.index(low)
            parts[i : i + 2] = [self.made[low]]
            del ranks[i]
            if i:
                ranks[i - 1] = get((parts[i - 1], parts[i]), _NONE)
            if i < len(ranks):
                ranks[i] = get((parts[i], parts[i + 1]), _NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n, get = len(parts), self.rank.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := get(pair, _NONE)) < _NONE]
        heapify(heap)
        while heap:
            low, i = heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or get((parts[i], parts[j])) != low:
                continue  # one of the two has merged with another since
            parts[i], parts[j], after[i] = self.made[low], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := get((parts[a], parts[b]), _NONE)) < _NONE:
                    heappush(heap, (r, a))
        return [p for p in parts if p >= 0]


class Encoder(dict):
    """Ids of words already met, as bytes (32 bits each, lowest byte first)."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.marks = regex.compile("|".join(f"({regex.escape(s)})" for s in merges.special) or "(?!)")

    def __missing__(self, word: str) -> bytes:
        data, m = word.encode(), self.merges
        ids = np.array(m.merge([m.inside[b] for b in data[:-1]] + [m.ends[data[-1]]]), "<u4").tobytes()
        if len(data) <= _SHORT:
            if len(self) >= _CACHED:
                self.clear()
            self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() alone would make ς at a word's end
        return b"".join(map(self.__getitem__, self.merges.words.findall(text.lower())))

    def encode(self, text: str) -> bytes:
        """The ids of a text.  A special token's name in it stands for that token."""
        out, at = [], 0
        for mark in self.marks.finditer(text):
            out += self._plain(text[at : mark.start()]), np.array(self.merges.special[mark[0]], "<u4").tobytes()
            at = mark.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The symbols with these ids, one space between them; word ends keep their mark."""
        return " ".join(map(self.merges.symbols.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the number of tokens, their ids (32 bits each, lowest byte first), and the ids decoded.

    Null and empty texts have no tokens and decode to an empty text, as do texts of white space.  Every row gives
    one row, repeated rows equal ones.
    """
    merges = Merges.load(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges)
        for part in (p for batch in batches for p in slices(batch)):
            ids = [encoder.encode(text or "") for text in part["text"].to_pylist()]
            yield pa.record_batch([*[part[c] for c in keep], pa.array([len(i) // 4 for i in ids], pa.int64()),
                                   pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                                  [*keep, "n_tokens", "ids", "decoded"])

    kept = docs.select(*keep)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema + ", n_tokens long, ids binary, decoded string")
