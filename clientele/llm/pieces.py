"""Splitting texts into the pieces of a SentencePiece vocabulary, and joining them again.

Of all ways to write a text as a sequence of pieces, the one with the highest sum of log scores is
taken (Viterbi).  Pieces are found in a double-array trie over UTF-8 bytes.  A space is part of the
piece that follows it (the marker U+2581 in the vocabulary file); characters without a piece are
written as single bytes, the character U+2581 of a text among them, so decoding gives back every text.

No piece reaches from a word into the space behind it, so each stretch of spaces and the word after it
is solved alone, and equal stretches of a batch only once, all of them side by side in numpy.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from clientele.llm.words import mix, slices, span_hashes, text_bytes

_MARKER = "▁"
_WIDE = 64


def _double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value``: the child of state s by byte b is base[s] + b if check holds s there."""
    root: dict = {}
    for key, value in keys.items():
        node = root
        for b in key:
            node = node.setdefault(b, {})
        node[-1] = value
    size = 1 << 12
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken = bytearray(size)
    taken[0] = 1
    todo, free = deque([(0, root)]), 256
    while todo:
        state, node = todo.popleft()
        value[state] = node.pop(-1, -1)
        if not node:
            continue
        children = sorted(node)
        at = max(1, free - children[0])
        while any(at + c < size and taken[at + c] for c in children):
            at += 1
        if at + 256 > size:
            base, check, value = (np.r_[x, np.full(size, fill, np.int32)] for x, fill in ((base, 0), (check, -1), (value, -1)))
            taken += bytes(size)
            size *= 2
        base[state] = at
        for c in children:
            taken[at + c], check[at + c] = 1, state
            todo.append((at + c, node[c]))
        while taken[free]:
            free += 1
    return base, check, value


@dataclass
class Vocabulary:
    """Pieces as bytes (a space for the marker), their log scores, and the trie over them."""

    pieces: list[bytes]
    score: np.ndarray
    byte_ids: np.ndarray
    byte_score: float
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]
    breaks_at_space: bool
    breaks_at_line: bool

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a SentencePiece model.  Merge ranks (of a BPE model) become log scores by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        score = np.array([model.get_score(i) for i in ids])
        pieces = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        raw = [b"" if special[i] else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_MARKER, " ").encode()
               for i, p in zip(ids, pieces)]
        normal = [i for i in ids if raw[i] and not model.is_byte(i)]
        if (np.diff(score[normal]) == -1).all():
            score = -np.log(np.maximum(1, 1 - score)) - np.log(np.log(len(normal)) + 0.58)
        byte_ids = np.full(256, -1, np.int32)
        for i in ids:
            if model.is_byte(i):
                byte_ids[raw[i][0]] = i
        if (byte_ids < 0).any():
            raise ValueError("the vocabulary has no pieces for single bytes")
        return cls(raw, score, byte_ids, float(score[normal].min()) - 10, _double_array({raw[i]: i for i in normal}),
                   not any(b" " in raw[i].lstrip(b" ") for i in normal), not any(b"\n" in raw[i] for i in normal))


def best_pieces(vocabulary: Vocabulary, text: bytes) -> list[int]:
    """The pieces of one text, found one byte after the other."""
    base, check, value = vocabulary.trie
    best, back = [0.0] + [-np.inf] * len(text), [(0, 0)] * (len(text) + 1)
    for i, first in enumerate(text):
        if best[i] + vocabulary.byte_score > best[i + 1]:
            best[i + 1], back[i + 1] = best[i] + vocabulary.byte_score, (i, int(vocabulary.byte_ids[first]))
        state = 0
        for j in range(i, len(text)):
            after = base[state] + text[j]
            if after >= len(check) or check[after] != state:
                break
            state = after
            if value[state] >= 0 and best[i] + vocabulary.score[value[state]] > best[j + 1]:
                best[j + 1], back[j + 1] = best[i] + vocabulary.score[value[state]], (i, int(value[state]))
    out, at = [], len(text)
    while at:
        at, piece = back[at]
        out.append(piece)
    return out[::-1]


def _side_by_side(vocabulary: Vocabulary, text: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of many short texts (a row of ``text`` each), all together, and how many each has."""
    base, check, value = vocabulary.trie
    n, width = text.shape
    best = np.full((width + 1, n), -np.inf)
    best[0] = 0
    piece, back = np.zeros((width + 1, n), np.int32), np.zeros((width + 1, n), np.int32)

    def offer(row, i, j, ids, score):
        better = score > best[j, row]
        row = row[better]
        best[j, row], piece[j, row], back[j, row] = score[better], ids[better], i

    for i in range(width):
        row = np.flatnonzero(size > i)
        offer(row, i, i + 1, vocabulary.byte_ids[text[row, i]], best[i, row] + vocabulary.byte_score)
        state = np.zeros(len(row), np.int32)
        for j in range(i, width):
            after = np.minimum(base[state] + text[row, j], len(check) - 1)
            alive = (check[after] == state) & (size[row] > j)
            row, state = row[alive], after[alive]
            if not len(row):
                break
            found = value[state] >= 0
            ids = value[state[found]]
            offer(row[found], i, j + 1, ids, best[i, row[found]] + vocabulary.score[ids])
    at, steps, row = size.copy(), [], np.arange(n)
    count = np.zeros(n, np.int64)
    while len(row := row[at[row] > 0]):
        steps.append((row, piece[at[row], row]))
        count[row] += 1
        at[row] = back[at[row], row]
    end, flat = np.cumsum(count), np.zeros(count.sum(), np.int32)
    for k, (row, ids) in enumerate(steps):
        flat[end[row] - 1 - k] = ids
    return flat, count


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] of them), start[1], ..."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """The ids of the pieces of each text (null and empty: none).  A space is put before each text."""
    data, offsets = text_bytes(texts)
    filled = np.diff(offsets) > 0
    padded = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.r_[0, np.cumsum(filled)]
    cut = np.zeros(len(padded) + 1, bool)
    cut[offsets] = True
    if vocabulary.breaks_at_space:
        cut[1:-1] |= (padded[1:] == 32) & (padded[:-1] != 32)
    if vocabulary.breaks_at_line:
        cut[:-1] |= padded == 10
        cut[1:] |= padded == 10
    edges = np.flatnonzero(cut)
    start, size = edges[:-1], np.diff(edges)
    key = span_hashes(mix(np.arange(256, dtype=np.uint64))[padded], start, edges[1:])
    _, one, which = np.unique(key, return_index=True, return_inverse=True)
    order = np.argsort(size[one], kind="stable")
    ids, counts, units = [], np.zeros(len(one), np.int64), start[one]
    sizes, low = size[one][order], 0
    while low < len(order):
        width = int(sizes[low])
        if width > _WIDE:
            found = best_pieces(vocabulary, padded[units[order[low]] :][:width].tobytes())
            high, flat, count = low + 1, np.array(found, np.int32), len(found)
        else:
            high = int(np.searchsorted(sizes, width + width // 4, side="right"))
            group = order[low:high]
            width = int(sizes[high - 1])
            at = np.minimum(units[group][:, None] + np.arange(width), len(padded) - 1)
            flat, count = _side_by_side(vocabulary, padded[at], size[one][group])
        ids.append(flat)
        counts[order[low:high]] = count
        low = high
    first = np.zeros(len(one), np.int64)
    first[order] = np.cumsum(counts[order]) - counts[order]
    ids = np.concatenate(ids)[_ranges(first[which], counts[which])] if ids else np.zeros(0, np.int32)
    ends = np.r_[0, np.cumsum(counts[which])][np.searchsorted(edges, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The texts that lists of pieces stand for."""
    size = np.array([len(p) for p in vocabulary.pieces])
    table, first = np.frombuffer(b"".join(vocabulary.pieces), np.uint8), np.cumsum(size) - size
    flat, edges = ids.flatten().to_numpy(), np.r_[0, np.cumsum(np.diff(ids.offsets.to_numpy()))]
    data = table[_ranges(first[flat], size[flat])]
    ends = np.r_[0, np.cumsum(size[flat])][edges]
    filled = np.diff(ends) > 0
    data = np.delete(data, ends[:-1][filled])
    ends = ends - np.r_[0, np.cumsum(filled)]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def encode_documents(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the ids of the text's pieces, their number, and the text decoded from them again.

    Null and empty texts have no pieces and decode to an empty text.
    """
    vocabulary = Vocabulary.load(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            ids = encode(vocabulary, part["text"])
            yield pa.record_batch([*[part[c] for c in keep], ids, ids.value_lengths().cast(pa.int64()), decode(vocabulary, ids)],
                                  [*keep, "pieces", "n_pieces", "decoded"])

    kept = docs.select(*keep)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        run, schema + ", pieces array<int>, n_pieces long, decoded string")
