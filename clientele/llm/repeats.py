"""Passages that documents share, found by seed and extend.

1. *Seeds.*  Of all short runs of words in a window of ``length`` words, the one with the
   smallest hash is the window's anchor.  Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so a document has few.
2. *Extension.*  Documents are joined on anchors that occur in several of them.  Only
   there, the windows that reach from the anchor to both sides are compared.
3. Windows found in an earlier document are merged into maximal repeats.

Copies of a whole text are settled by a digest first, so large groups of copies
never reach the seeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import Words, slices, span_hashes, split_words
from clientele.runtime import staged


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size, m = 1, x
    while 2 * size <= width:
        m = np.minimum(m[:-size], m[size:])
        size *= 2
    n = len(x) - width + 1
    return np.minimum(m[:n], m[width - size : width - size + n])


def _windows(words: Words, length: int, seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, anchor and hashes of the words of every window of ``length`` words within one text."""
    hashes = words.hashes()
    start = np.arange(len(hashes))
    start = start[start + length <= np.repeat(words.first[1:], words.counts)]
    if not len(start):
        return start, hashes[:0], hashes
    runs = np.arange(len(hashes) - seed_words + 1)
    lowest = _sliding_min(span_hashes(hashes, runs, runs + seed_words, 1), length - seed_words + 1)
    return start, lowest[start], hashes


def _anchors(length: int, seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            words = split_words(part["text"])
            start, anchor, _ = _windows(words, length, seed_words)
            row = words.row()[start]
            new = np.ones(len(row), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            yield pa.record_batch([part["doc_id"].take(pa.array(row[new])), pa.array(anchor[new].view(np.int64))],
                                  ["doc_id", "anchor"])

    return run


def _extended(length: int, seed_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            words = split_words(part["text"])
            start, anchor, hashes = _windows(words, length, seed_words)
            seeds = part["anchors"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            near = np.isin(anchor.view(np.int64), seeds)
            start, anchor = start[near], anchor[near].view(np.int64)
            window = span_hashes(hashes, start, start + length, 2).view(np.int64)
            row = words.row()[start]
            order = np.lexsort((window, row))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(window[order]) != 0) | (np.diff(row[order]) != 0)
            keep = order[new]
            yield pa.record_batch([part["doc_id"].take(pa.array(row[keep])), pa.array(anchor[keep]), pa.array(window[keep])],
                                  ["doc_id", "anchor", "window"])

    return run


def _without_repeats(length: int):
    columns = ["doc_id", "n_words", "n_removed", "repeats", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            words = split_words(part["text"])
            counts, first, hashes = words.counts, words.first, None
            covered = np.zeros(len(words.start) + 1, np.int32)
            for i in np.flatnonzero(part["copy"].to_numpy(zero_copy_only=False) & (counts >= length)):
                covered[first[i]] += 1
                covered[first[i + 1]] -= 1
            for i, found in enumerate(part["windows"]):
                if found.is_valid and len(found):
                    hashes = words.hashes() if hashes is None else hashes
                    at = np.arange(first[i], first[i + 1] - length + 1)
                    at = at[np.isin(span_hashes(hashes, at, at + length, 2).view(np.int64), found.values.to_numpy())]
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + length, -1)
            gone = np.cumsum(covered[:-1]) > 0
            data, start, end = words.data.tobytes(), words.start.tolist(), words.end.tolist()
            kept, repeats, removed = [], [], np.add.reduceat(np.r_[gone, False], first[:-1]) * (counts > 0)
            for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
                stay = range(a, b) if not removed[i] else (np.flatnonzero(~gone[a:b]) + a).tolist()
                kept.append(b" ".join([data[start[k] : end[k]] for k in stay]))
                spans = []
                if removed[i]:
                    inside = np.diff(np.r_[False, gone[a:b], False].astype(np.int8))
                    spans = [{"start": int(x), "end": int(y)}
                             for x, y in zip(np.flatnonzero(inside == 1), np.flatnonzero(inside == -1))]
                repeats.append(spans)
            yield pa.record_batch([
                part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()).cast(pa.string())], columns)

    return run


def remove_repeats(docs: DataFrame, length: int = 50, seed_words: int = 10) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without the passages that an earlier one has.

    A word goes if it lies in a run of ``length`` words that also occurs in a document
    with a smaller doc_id.  Returns doc_id, n_words, n_removed, repeats (maximal runs of
    removed words: start, end) and kept (the other words, joined by one space).  Null
    and empty texts have no words; texts shorter than ``length`` stay whole.  Every row gives one row,
    repeated rows equal ones; rows without a doc_id stay whole.
    """
    texts = docs.select("doc_id", "text")
    digest = texts.groupBy(F.md5("text").alias("digest")).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    digest = staged(digest.where("digest IS NOT NULL AND n > 1"), "copied-texts")
    copies = staged(texts.select("doc_id", F.md5("text").alias("digest")).join(digest, "digest")
                    .where("doc_id > first").select("doc_id", "digest"), "copies")

    anchors = staged(texts.mapInArrow(_anchors(length, seed_words), "doc_id long, anchor long"), "anchors")
    anchors = anchors.join(copies, "doc_id", "left_anti")
    shared = staged(anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("anchor"), "shared-anchors")
    seeds = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))

    windows = staged(texts.join(seeds, "doc_id").mapInArrow(
        _extended(length, seed_words), "doc_id long, anchor long, window long"), "windows")
    origin = staged(windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                    .where("low < high").select("anchor", "window", "low"), "repeated-windows")
    repeated = (windows.join(origin, ["anchor", "window"]).where("doc_id > low")
                .select("doc_id", "window").unionByName(copies, allowMissingColumns=True)
                .groupBy("doc_id").agg(F.collect_list("window").alias("windows"), F.collect_set("digest").alias("copied")))
    marked = texts.join(repeated, "doc_id", "left").withColumn("copy", F.expr(
        "CASE WHEN size(copied) > 0 THEN coalesce(array_contains(copied, md5(text)), false) ELSE false END"))
    return marked.mapInArrow(_without_repeats(length), (
        "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept string"))
