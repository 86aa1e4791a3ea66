"""Near-duplicate documents by SimHash."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import slices, split_words
from clientele.operators.components import connected_components
from clientele.runtime import staged

_BLOCK = 1 << 16


def simhash(words: list[bytes], shingle: int) -> int:
    """The majority bits of the XXH64 values (seed 42) of all runs of ``shingle`` words.

    Fewer words count as one run; no words give 0.
    """
    if not words:
        return 0
    text = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    stop = np.cumsum(size + 1) - 1
    start, stop = (stop - size).tolist(), stop[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(stop), _BLOCK):
        h = [xxhash.xxh64_intdigest(text[a:b], 42) for a, b in zip(start[i : i + _BLOCK], stop[i : i + _BLOCK])]
        ones += np.unpackbits(np.array(h, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stop)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every text of ``docs``; null counts as empty, A-Z as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            words = split_words(part["text"], lower=True)
            data, first = words.data.tobytes(), words.first.tolist()
            each = [data[a:b] for a, b in zip(words.start.tolist(), words.end.tolist())]
            found = np.array([simhash(each[a:b], shingle) for a, b in zip(first, first[1:])], np.uint64)
            yield pa.record_batch([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _fixed(free: int, parts: int, distance: int) -> list[int]:
    """Masks that each keep all but ``distance`` of the ``parts`` into which the bits of ``free`` are cut.

    Values that differ in at most ``distance`` of these bits are equal under at least one mask.
    """
    bits = [1 << i for i in range(64) if free >> i & 1]
    cut = [sum(bits[len(bits) * i // parts : len(bits) * (i + 1) // parts]) for i in range(parts)]
    return [sum(kept) for kept in combinations(cut, parts - distance)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(fingerprints: DataFrame, distance: int = 3, crowded: int = 2000) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``fingerprint`` that differ in 1 to ``distance`` bits.

    The 64 bits are cut into ``distance + 3`` blocks; values that close agree in at least
    three blocks, so only values that share some three blocks are compared.  Where more than
    ``crowded`` values share them, their other bits are cut again, more finely, so that
    near copies by the million still meet in small groups and no pair is lost.
    """
    every = (1 << 64) - 1
    masks = _fixed(every, distance + 3, distance)
    values = fingerprints.select("fingerprint").distinct()
    keys = values.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    keys = keys.withColumn("part", F.expr("fingerprint & mask"))
    large = staged(keys.groupBy("mask", "part").count().where(F.col("count") > crowded).select("mask", "part"),
                   "crowded-blocks")
    if not large.isEmpty():
        finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[
            F.lit(_signed(m | extra)) for extra in _fixed(every ^ m, 8, distance)]))])
        inside = keys.join(large, ["mask", "part"], "left_semi")
        inside = inside.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask")).distinct()
        keys = keys.join(large, ["mask", "part"], "left_anti").unionByName(
            inside.withColumn("part", F.expr("fingerprint & mask")))
    a, b = (keys.withColumnRenamed("fingerprint", name) for name in "ab")
    return (a.join(b, ["mask", "part"]).where(F.expr(f"a < b AND bit_count(a ^ b) <= {distance}"))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that can be reached over such links.  Texts
    without words share the fingerprint 0 and are linked like others.
    """
    found = staged(fingerprints(docs, shingle), "fingerprints")
    linked = connected_components(close_pairs(found, distance), "a", "b")
    linked = linked.select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    smallest = found.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).join(linked, "fingerprint", "left")
    root = F.coalesce("root", "fingerprint")
    lowest = smallest.groupBy(root.alias("root")).agg(F.min("low").alias("component_id"))
    classes = staged(smallest.select("fingerprint", root.alias("root")).join(lowest, "root")
                     .select("fingerprint", "component_id"), "near-duplicate-classes")
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
