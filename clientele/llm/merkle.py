"""Merkle trees of texts: equal roots mean equal texts, differing branches show where texts differ.

A text is cut into paragraphs (lines), and these into leaves of a few words.  Where a leaf
ends depends on its last word alone, so an edit changes the leaves it touches and no others.
(Only in runs without such a word are leaves cut by length: at 16 words, or 64 bytes of one.)
Sections are runs of paragraphs that end at a blank line or at a paragraph whose digest is
divisible by 8, so that long texts without blank lines have branches too.

A fingerprint is written as ``root;section;section...`` and a section as
``digest,paragraph,paragraph...``: 32 hex digits for the root, 8 for a section or a paragraph,
followed in a paragraph by 8 for each leaf.  With fewer, unrelated leaves of long texts would agree by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import Words, mix, slices, span_hashes, split_words


def _leaf_ends(words: Words, values: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    last = span_hashes(values, words.start, words.end) % np.uint64(4) == 0
    fresh = np.r_[True, last[:-1] | (np.diff(np.searchsorted(paragraphs, words.start, side="right")) > 0)][: len(last)]
    at = np.arange(len(last))
    last |= (at - np.maximum.accumulate(np.where(fresh, at, 0))) % 16 == 15
    long = [np.arange(a + 64, b, 64) for a, b in zip(words.start, words.end) if b - a > 64] if (
        (words.end - words.start) > 64).any() else []
    return np.concatenate([words.end[last], *long])


def fingerprints(texts: pa.Array) -> list[str]:
    """The Merkle tree of each text (null: empty)."""
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    values = mix(np.arange(256, dtype=np.uint64))[data]
    lines = np.flatnonzero(data == 10) + 1
    # A leaf ends after its last word, a paragraph after its line feed, a text at its end.
    cuts = np.unique(np.r_[_leaf_ends(words, values, np.unique(np.r_[lines, offsets])), lines, offsets])
    begin, end = cuts[:-1], cuts[1:]
    leaf = span_hashes(values, begin, end)
    raw, short = leaf.astype("<u8").tobytes(), (leaf >> np.uint64(32)).astype(">u4").tobytes().hex()
    paragraph = np.searchsorted(cuts, np.unique(np.r_[lines, offsets])).tolist()
    edges = np.searchsorted(paragraph, np.searchsorted(cuts, offsets)).tolist()
    out = []
    for a, b in zip(edges, edges[1:]):
        sections, branch, inner = [], [], blake2b(digest_size=16)
        for i in range(a, b):
            x, y = paragraph[i], paragraph[i + 1]
            digest = blake2b(raw[8 * x : 8 * y], digest_size=16).digest()
            inner.update(digest)
            branch.append(digest[:4].hex() + short[8 * x : 8 * y])
            if i == b - 1 or digest[0] % 8 == 0 or end[y - 1] - begin[x] == 1:
                sections.append((inner.digest(), branch))
                branch, inner = [], blake2b(digest_size=16)
        root = blake2b(b"".join(d for d, _ in sections), digest_size=16).hexdigest()
        out.append(";".join([root, *[",".join([d[:4].hex(), *p]) for d, p in sections]]))
    return out


def leaves(fingerprint: str) -> list[str]:
    return [p[i : i + 8] for s in fingerprint.split(";")[1:] for p in s.split(",")[1:] for i in range(8, len(p), 8)]


def likeness(a: str, b: str) -> float:
    """1 for equal texts, else the share of leaves that two fingerprints have in common."""
    if a == b:
        return 1.0
    x, y = leaves(a), leaves(b)
    return 2 * (Counter(x) & Counter(y)).total() / (len(x) + len(y)) if x or y else 0.0


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``b`` that ``a`` lacks; sections in common are not looked into."""
    if a.split(";")[0] == b.split(";")[0]:
        return []
    known = {s.split(",")[0]: s for s in a.split(";")[1:]}
    old = {p for s in known.values() for p in s.split(",")[1:]}
    out, n = [], 0
    for s in b.split(";")[1:]:
        digest, *paragraphs = s.split(",")
        if digest not in known:
            out += [n + i for i, p in enumerate(paragraphs) if p not in old]
        n += len(paragraphs)
    return out


def with_next(docs: DataFrame, rows: int = 5000) -> DataFrame:
    """``docs`` (doc_id, text) in sorted runs, each followed by the row that comes next.

    Adds ``run`` and ``guard``: true for the row that only closes a run (after the last document, the
    first).  Runs begin at ids drawn from the data, about ``rows`` rows apart; only these reach the driver.
    """
    ids = docs.select("doc_id")
    drawn = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // 16))) == 0).toPandas()["doc_id"]
    starts = np.sort(drawn.to_numpy(np.int64))[16::16]
    least = ids.agg(F.min("doc_id")).first()[0]

    @F.pandas_udf("array<int>")
    def runs(doc: pd.Series) -> pd.Series:
        """The run of each id; then that which it closes."""
        own = np.searchsorted(starts, doc.to_numpy(), side="right")
        ends = np.isin(doc.to_numpy(), starts)
        return pd.Series([[r, len(starts)] if d == least else [r, r - 1] if e else [r]
                          for d, r, e in zip(doc.tolist(), own.tolist(), ends.tolist())])

    return (docs.select("doc_id", "text", F.posexplode(runs("doc_id")).alias("guard", "run"))
            .withColumn("guard", F.col("guard") == 1)
            .repartition(len(starts) + 1, "run").sortWithinPartitions("run", "guard", "doc_id"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for part in (p for batch in batches for p in slices(batch)):
        if held is not None:
            part = pa.concat_batches([held, part])
        held = part.slice(part.num_rows - 1)
        own = np.flatnonzero(~part["guard"].to_numpy(zero_copy_only=False)[:-1])
        if not len(own):
            continue
        texts = [t or "" for t in part["text"].to_pylist()]
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in own]
        prints, changed = fingerprints(part["text"]), fingerprints(pa.array(edited, pa.string()))
        yield pa.record_batch([
            part["doc_id"].take(pa.array(own)), pa.array([len(texts[i]) for i in own], pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in edited]), pa.array([prints[i] for i in own]), pa.array(changed),
            pa.array([likeness(prints[i], c) for i, c in zip(own, changed)]),
            pa.array([likeness(prints[i], prints[i + 1]) for i in own])],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def edit_study(docs: DataFrame) -> DataFrame:
    """How far the fingerprint of each text is from that of an edited copy, and from the next document's.

    The copy ends in the first floor(n_chars / 4) characters of the next document by doc_id
    (or all it has) instead of its own last ones; after the last document comes the first.
    Null texts count as empty.
    """
    return with_next(docs).mapInArrow(_compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
