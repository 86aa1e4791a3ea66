"""Phrases of two and three words that stand together more often than their parts would let expect.

Texts are dealt to shards.  Each shard has an index of its own (an FM-index over word numbers): its positions sorted by
the words that follow, and for each of these rows the word before.  All places of a phrase are one interval of rows.
Reading on to the right divides the interval; the words before it lead to the intervals of the phrases that are one word longer
to the left.  So a shard lists its phrases with their counts without looking at any place twice.

Counts are summed across shards.  A phrase can't be more frequent than its parts, so only words and pairs that are frequent in
all shards together are extended; each shard is told which of its own these are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.words import SEPARATOR, slices, split_words
from clientele.runtime import staged

#: . , ; : ! ? and line breaks end a piece; no phrase crosses them.
STOPS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_HELD = 1_000_000
_VOCABULARY = "array<struct<lang: string, word: string, n: long>>"


class WordIndex:
    """The rows of a shard: positions sorted by the next three numbers.  0 stands for a break."""

    def __init__(self, numbers: np.ndarray):
        n, ahead = len(numbers), np.r_[numbers, 0, 0]
        if n and int(numbers.max()) < 1 << 21:
            self.order = np.argsort(numbers << 42 | ahead[1:-1] << 21 | ahead[2:])
        else:
            self.order = np.lexsort((ahead[2:], ahead[1:-1], numbers))
        self.numbers = ahead
        self.head = numbers[self.order]
        #: For each row, the row of the position before it; rows with the same word before them keep their order.
        self.step = np.empty(n, np.int64)
        self.step[np.sort(numbers[self.order - 1] << 32 | np.arange(n)) & 0xFFFFFFFF] = np.arange(n)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals (start, end) of all pairs of words: those of single words, extended by one word to the right."""
        after = self.numbers[self.order + 1]
        edges = np.flatnonzero(np.r_[True, (np.diff(self.head) != 0) | (np.diff(after) != 0), True][: len(self.head) + 1])
        start, end = edges[:-1], edges[1:]
        both = (self.head[start] > 0) & (after[start] > 0)
        return start[both], end[both]

    def words(self, start: np.ndarray, length: int) -> list[np.ndarray]:
        """The first ``length`` words of the phrases whose intervals begin at ``start``."""
        return [self.numbers[self.order[start] + i] for i in range(length)]

    def extend_left(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases one word longer to the left: which interval each extends, and its own interval."""
        size = end - start
        which = np.repeat(np.arange(len(start)), size)
        to = self.step[np.arange(len(which)) + np.repeat(start - (np.cumsum(size) - size), size)]
        order = np.argsort(to)
        which, to = which[order], to[order]
        first = np.flatnonzero(np.r_[True, (np.diff(which) != 0) | (np.diff(self.head[to]) != 0)][: len(to)])
        which, begin, stop = which[first], to[first], to[first] + np.diff(np.r_[first, len(to)])
        real = self.head[begin] > 0
        return which[real], begin[real], stop[real]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, first their lowest bytes, then the next ones, compressed."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint8).reshape(4, n).T).view("<i4").ravel()


def _shards(most: int):
    """Texts to shards of about ``most`` words: their word numbers (packed; 0 for a break), and what these stand for."""

    def shard(held: list, number: int) -> pa.RecordBatch:
        words, langs = (pa.chunked_array(x).unify_dictionaries().combine_chunks() for x in list(zip(*held))[:2])
        both = langs.indices.to_numpy().astype(np.int64) << 40 | words.indices.to_numpy()
        kinds, which, n = np.unique(both, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")  # low numbers for frequent words leave the high bytes empty
        which, kinds, n = np.argsort(order)[which], kinds[order], n[order]
        numbers = np.insert((which + 1).astype("<i4"), np.flatnonzero(np.concatenate([b for *_, b in held])) + 1, 0)
        vocabulary = pa.StructArray.from_arrays([langs.dictionary.take(pa.array(kinds >> 40)), words.dictionary.take(
            pa.array(kinds & (1 << 40) - 1)), pa.array(n)], ["lang", "word", "n"])
        return pa.record_batch([pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([len(numbers)]), pa.array([_packed(numbers)]),
                                pa.ListArray.from_arrays(pa.array([0, len(vocabulary)], pa.int32()), vocabulary)],
                               ["shard", "size", "numbers", "vocabulary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for part in (p for batch in batches for p in slices(batch, max_bytes=1 << 18)):
            found = split_words(part["text"], lower=True, separator=SEPARATOR | STOPS)
            if not len(found.start):
                continue
            # Words and what lies between them share one buffer; every second string of it is a word.
            edges = np.stack([found.start, found.end], axis=1).ravel()
            strings = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(found.data))
            row, stops = found.row(), np.r_[0, np.cumsum(STOPS[found.data])]
            ends = np.r_[(row[1:] != row[:-1]) | (stops[found.start[1:]] != stops[found.end[:-1]]), True]
            held.append((strings.take(pa.array(np.arange(0, len(edges), 2))).cast(pa.string()).dictionary_encode(),
                         part["lang"].dictionary_encode().take(pa.array(row)), ends))
            size += len(row)
            if size >= most:
                yield shard(held, number)
                held, size, number = [], 0, number + 1
        if held:
            yield shard(held, number)

    return run


def _indexed(row: dict) -> tuple[WordIndex, np.ndarray]:
    """The index over a shard's frequent words (all others are breaks), and their ids in the whole corpus."""
    numbers = _unpacked(row["numbers"], row["size"].as_py())
    place, ids = row["place"].values.to_numpy(), row["id"].values.to_numpy()
    order = np.argsort(place)  # a shuffle may hand the words over in another order each time; pairs are told by their place
    place, ids = place[order], ids[order]
    short = np.zeros(int(numbers.max()) + 1, np.int64)
    short[place + 1] = np.arange(1, len(ids) + 1)
    numbers = short[numbers]
    return WordIndex(numbers[(numbers > 0) | np.r_[True, numbers[:-1] > 0]]), np.r_[-1, ids]


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: batch[name][i] if name != "numbers" else batch[name][i].as_buffer() for name in batch.schema.names}


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's pairs of frequent words; ``place`` is their place among them."""
    for row in (r for batch in batches for r in _rows(batch)):
        index, ids = _indexed(row)
        start, end = index.pairs()
        x, y = index.words(start, 2)
        yield pa.record_batch([pa.array(np.full(len(x), row["shard"].as_py())), pa.array(np.arange(len(x))), pa.array(ids[x]),
                               pa.array(ids[y]), pa.array(end - start)], ["shard", "place", "x", "y", "n"])


def _added_up(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Triples of several shards with their counts: one row for each different triple."""
    x, y, z, n = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((z, y, x))
    x, y, z, n = x[order], y[order], z[order], n[order]
    first = np.flatnonzero(np.r_[True, (np.diff(x) != 0) | (np.diff(y) != 0) | (np.diff(z) != 0)][: len(x)])
    return x[first], y[first], z[first], np.add.reduceat(n, first) if len(first) else n


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The triples whose two pairs are frequent: those of the pairs at ``pairs``, extended by one word to the left.

    Counts of a task's shards are added up before they leave it, as far as ``_HELD`` rows allow.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def given(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.record_batch(list(map(pa.array, rows)), ["x", "y", "z", "n"])

    for row in (r for batch in batches for r in _rows(batch)):
        index, ids = _indexed(row)
        start, end = index.pairs()
        these = np.sort(row["pairs"].values.to_numpy())
        start, end = start[these], end[these]
        x, y = index.words(start, 2)
        frequent = x << 32 | y  # in order, as the intervals are
        _, start, end = index.extend_left(start, end)
        x, y, z = index.words(start, 3)
        at = np.minimum(np.searchsorted(frequent, x << 32 | y), len(frequent) - 1)
        kept = frequent[at] == x << 32 | y if len(at) else np.zeros(0, bool)
        held.append((*(ids[w[kept]] for w in (x, y, z)), (end - start)[kept]))
        if sum(len(rows[0]) for rows in held) > _HELD:
            held = [_added_up(held)]
            if len(held[0][0]) > _HELD // 2:
                yield given(held.pop())
    if held:
        yield given(_added_up(held))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, first: int = 2000, shard: int = 1 << 19) -> DataFrame:
    """The most telling phrases of each language in ``docs`` (lang, text).

    A-Z count as a-z.  Phrases have two or three words of one piece of text and occur at least ``least`` times.  Cut in two, a phrase
    of count a scores a * a / (l * r), in whole millionths, with the counts l and r of its parts; the cut with the lowest score
    counts, of equal ones the first.  Phrases within a longer one that has at least ``covered`` percent of their count are left out.

    Returns lang (null: ``und``), rank, phrase, a, l, r, n (words of the language) and score of the ``first`` phrases of each
    language by score, count and phrase.  Null and empty texts have no words.  All counts are exact; ``shard`` (words in a
    shard) changes nothing but memory and speed.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = staged(texts.mapInArrow(_shards(shard), f"shard long, size long, numbers binary, vocabulary {_VOCABULARY}"), "shards")
    # Words and pairs have one row for each shard that holds them.  One shuffle brings these together: for the sum, and
    # for the id of a word, which is the number of the first of its rows.
    entries = shards.select("shard", F.posexplode("vocabulary").alias("place", "entry")).select(
        "shard", "place", "entry.*", F.monotonically_increasing_id().alias("row"))
    same = Window.partitionBy("lang", "word")
    told = staged(entries.withColumns({"f": F.sum("n").over(same), "id": F.min("row").over(same)}).where(F.col("f") >= least).select(
        "shard", "place", "id", *(F.when(F.col("row") == F.col("id"), F.col(c)).alias(c) for c in ("lang", "word", "f"))), "told-words")
    frequent = told.where("f IS NOT NULL")
    indexed = shards.select("shard", "size", "numbers").join(told.groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known")), "shard")
    indexed = indexed.select("shard", "size", "numbers", F.col("known.place").alias("place"), F.col("known.id").alias("id"))

    same = Window.partitionBy("x", "y")
    in_shard = staged(indexed.mapInArrow(_pairs, "shard long, place long, x long, y long, n long").withColumns(
        {"f": F.sum("n").over(same), "first": F.min("shard").over(same)}).where(F.col("f") >= least).select(
        "shard", "place", *(F.when(F.col("shard") == F.col("first"), F.col(c)).alias(c) for c in ("x", "y", "f"))), "told-pairs")
    pairs = in_shard.where("f IS NOT NULL").select("x", "y", "f")
    known = in_shard.groupBy("shard").agg(F.collect_list(F.col("place").cast("int")).alias("pairs"))
    triples = staged(indexed.join(known, "shard").mapInArrow(_triples, "x long, y long, z long, n long")
                     .groupBy("x", "y", "z").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "triples")

    longer = (triples.select("x", "y", "a").union(triples.select("y", "z", "a")).groupBy("x", "y").agg(F.max("a").alias("longer")))
    short = (pairs.withColumnRenamed("f", "a").join(longer, ["x", "y"], "left")
             .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))))
    word = lambda c: frequent.select(F.col("id").alias(c), F.col("word").alias(f"word_{c}"), F.col("f").alias(f"f_{c}"), *(["lang"] if c == "x" else []))
    pair = lambda a, b: pairs.select(F.col("x").alias(a), F.col("y").alias(b), F.col("f").alias(f"f_{a}{b}"))
    cut = lambda l, r: F.expr(f"struct((1000000 * cast(a AS decimal(38, 0)) * a) div (cast({l} AS decimal(38, 0)) * {r}) AS score, {l} AS l, {r} AS r)")
    two = short.join(word("x"), "x").join(word("y"), "y").select(
        "lang", F.concat_ws(" ", "word_x", "word_y").alias("phrase"), "a", cut("f_x", "f_y").alias("cut"))
    first_cut, second_cut = cut("f_x", "f_yz"), cut("f_xy", "f_z")
    three = triples.join(pair("x", "y"), ["x", "y"]).join(pair("y", "z"), ["y", "z"]).join(word("x"), "x").join(word("y"), "y").join(word("z"), "z").select(
        "lang", F.concat_ws(" ", "word_x", "word_y", "word_z").alias("phrase"), "a",
        F.when(first_cut["score"] <= second_cut["score"], first_cut).otherwise(second_cut).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = two.union(three).select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    totals = entries.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
