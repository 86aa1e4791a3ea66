"""Log-likelihood of whole texts under a gated language model and under word counts.

Words are known by a 64-bit hash.  All training texts are counted, however many different words they
have.  The most frequent words are tokens of the model; any other word is predicted as one
of eight kinds (by length and by whether it is plain ASCII), and within its kind by its count.
Words too rare for the table that goes to all tasks are looked up in the full counts by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.gated import GatedModel, Moments
from clientele.llm.words import slices, split_words
from clientele.runtime import staged

KINDS = 8
#: Stands for the end of a text among the hashes of words.
END = 0
_HELD = 4_000_000
#: Bytes of text that are split at once; their arrays then fit into a processor's cache.
_SLICE = 1 << 18
#: Weights that are averaged together.
_PIECE = 64


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and kind of each text's words and end, and where each text begins among them."""
    words = split_words(texts, lower=True)
    other = np.r_[0, np.cumsum(words.data >= 128)]
    kind = np.minimum((words.end - words.start - 1) // 4, 3) + 4 * (other[words.end] > other[words.start])
    return (np.insert(words.hashes().view(np.int64), words.first[1:], END), np.insert(kind, words.first[1:], 0),
            words.first + np.arange(len(words.first)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of a partition; handed on whenever very many different ones are held."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged():
        word, kind, n = (np.concatenate(x) for x in zip(*held))
        word, first, which = np.unique(word, return_index=True, return_inverse=True)
        return word, kind[first], np.bincount(which, n).astype(np.int64)

    for part in (p for batch in batches for p in slices(batch, max_bytes=_SLICE)):
        word, kind, _ = _tokens(part["text"])
        held.append((word, kind, np.ones(len(word), np.int64)))
        if sum(len(x[0]) for x in held) > _HELD:
            held = [merged()]
            if len(held[0][0]) > _HELD // 2:
                yield pa.record_batch(list(map(pa.array, held.pop())), ["word", "kind", "n"])
    if held:
        yield pa.record_batch(list(map(pa.array, merged())), ["word", "kind", "n"])


def _boundary(rows: DataFrame, part: Column, room: int) -> tuple[int | None, int]:
    """Taking parts from the highest down, the first that exceeds ``room`` rows (None: all fit), and the room left."""
    for row in sorted(rows.groupBy(part.alias("part")).agg(F.count("*").alias("size")).collect(), reverse=True):
        if row["size"] > room:
            return row["part"], room
        room -= row["size"]
    return None, room


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words with the highest counts, nearly ``most`` and never more.

    A histogram of the counts' logarithms gives the lowest count to take; of the words about as
    frequent as that, those with the highest hashes fill the room left.  So no task sorts its
    words or sends any that are not taken.
    """
    level, slot = F.floor(64 * F.log("n")), F.pmod("word", F.lit(1024))
    lowest, room = _boundary(counts, level, most)
    if lowest is None:
        return counts
    edge, _ = _boundary(counts.where(level == lowest), slot, room)
    return counts.where((level > lowest) | ((level == lowest) & (slot > edge)))


@dataclass
class Lexicon:
    """The frequent words sorted by hash, with count and token of the model (-1: none); totals by kind."""

    word: np.ndarray
    n: np.ndarray
    token: np.ndarray
    words: int
    kind_total: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, frequent: int, modelled: int) -> Lexicon:
        top = most_frequent(counts.where(F.col("word") != END), frequent).toPandas()
        top = top.sort_values(["n", "word"], ascending=[False, True])
        end = counts.where(F.col("word") == END).toPandas()["n"].sum()
        word, n = np.r_[END, top["word"].to_numpy(np.int64)], np.r_[end, top["n"].to_numpy(np.int64)]
        token = np.where(np.arange(len(word)) < modelled, np.arange(len(word)), -1)
        total = np.ones(KINDS)
        for row in counts.groupBy("kind").agg(F.sum("n"), F.count("*")).collect():
            total[row[0]] += row[1] + row[2]
        kinds = np.r_[0, top["kind"].to_numpy(np.int64)][token >= 0]
        total -= np.bincount(kinds, n[token >= 0] + (n[token >= 0] > 0), KINDS)
        order = np.argsort(word)
        return cls(word[order], n[order], token[order], int((token >= 0).sum()), total)

    def token_counts(self) -> np.ndarray:
        """How often each token of the model was met: the frequent words, then the kinds of all others."""
        own = self.token >= 0
        return np.r_[self.n[own][np.argsort(self.token[own])], self.kind_total]

    def look_up(self, word: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the frequent words) and token of the model for each word."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        found = self.word[at] == word
        token = np.where(found, self.token[at], -1)
        return np.where(found, self.n[at], -1), np.where(token < 0, self.words + kind, token).astype(np.int32)


def _learn(model: GatedModel, rate: float):
    """One pass over the texts of a partition; returns its weights in pieces, with the number of tokens learned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments, held, size, total = Moments(len(model.weights)), [], 0, 0
        for batch in batches:
            for tokens in batch["tokens"]:
                held.append(np.frombuffer(tokens.as_buffer(), np.int32))
                size += len(held[-1])
                if size > _HELD // 4:
                    model.fit(held, moments, rate)
                    held, size, total = [], 0, total + size
        if held:
            model.fit(held, moments, rate)
            total += size
        if total:
            pieces = [model.weights[i : i + _PIECE].tobytes() for i in range(0, len(model.weights), _PIECE)]
            yield pa.record_batch([pa.array(range(len(pieces)), pa.int64()), pa.array([total] * len(pieces), pa.int64()),
                                   pa.array(pieces, pa.binary())], ["piece", "n", "weights"])

    return run


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of each piece of the weights, by the number of tokens."""
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for piece, n, weights in zip(*(column.to_pylist() for column in batch.columns)):
            before, total = sums.get(piece, (0, 0.0))
            sums[piece] = before + n, total + n * np.frombuffer(weights, np.float32).astype(np.float64)
    yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(
        [(total / n).astype(np.float32).tobytes() for n, total in sums.values()], pa.binary())], ["piece", "weights"])


def train(docs: DataFrame, lexicon: Lexicon, rounds: int = 3, rate: float = 6e-3) -> GatedModel:
    """Learns from every text as a whole, once.

    The model begins with the words' own frequencies.  The texts are dealt to ``rounds`` rounds.  In each, all partitions
    start from the same weights and learn from their own texts; the mean of what they end with, by their numbers of tokens,
    starts the next round.  Only the model reaches the driver.
    """
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, max_bytes=_SLICE)):
            word, kind, edges = _tokens(part["text"])
            token = lexicon.look_up(word, kind)[1]
            yield pa.record_batch([pa.array([token[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["tokens"])

    model = GatedModel(lexicon.words, KINDS)
    model.begin_with(lexicon.token_counts())
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for i in range(rounds):
        learned = docs.select("text").where(F.coalesce(part, F.lit(0)) == i).mapInArrow(known, "tokens binary").mapInArrow(_learn(model, rate * (1 - 0.9 * i / rounds)), "piece long, n long, weights binary")
        means = (learned.repartition("piece").sortWithinPartitions("piece", "n", "weights")
                 .mapInArrow(_mean, "piece long, weights binary").collect())
        if means:
            model.load(np.frombuffer(b"".join(r["weights"] for r in sorted(means)), np.float32))
    return model


def _score(lexicon: Lexicon, model: GatedModel):
    columns = ["doc_id", "n_tokens", "known", "logs", "model", "rare"]

    def judged(held: list) -> pa.RecordBatch:
        docs, token, size, known, logs, rare = (list(x) for x in zip(*held))
        token, size = np.concatenate(token), np.concatenate(size)
        scores = model.score(token, np.r_[0, np.cumsum(size)]) / np.log(10)
        kinds = np.where(token >= lexicon.words, np.log10(lexicon.kind_total)[np.maximum(token - lexicon.words, 0)], 0)
        scores -= np.add.reduceat(kinds, np.cumsum(size) - size)
        return pa.record_batch([pa.concat_arrays(docs), pa.array(size), pa.array(np.concatenate(known)),
                                pa.array(np.stack(np.concatenate(logs))[:, 0]), pa.array(scores + np.concatenate(logs)[:, 1]),
                                pa.concat_arrays(rare)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in (p for batch in batches for p in slices(batch, max_bytes=_SLICE)):
            word, kind, edges = _tokens(part["text"])
            n, token = lexicon.look_up(word, kind)
            log = np.log10(np.maximum(n, 0) + 1)
            add = lambda x: np.add.reduceat(x, edges[:-1])
            outside = n < 0
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(outside)][edges], pa.int32()), pa.array(word[outside]))
            held.append((part["doc_id"], token, np.diff(edges), add((n > 0).astype(np.int64)),
                         np.stack([add(log), add(np.where(token >= lexicon.words, log, 0))], axis=1), rare))
            if sum(len(x[1]) for x in held) > _HELD // 2:
                yield judged(held)
                held = []
        if held:
            yield judged(held)

    return run


def score_documents(docs: DataFrame, frequent: int = 100_000, modelled: int = 1024) -> DataFrame:
    """Log10 probability of every text (doc_id, text) by the model (score) and by word counts (base_score).

    A text's tokens are its words, A-Z as a-z, and one end; null and empty texts have the end alone.  A
    seventh of the documents (crc32 of the doc_id as text, modulo 7, is 2) is held out from all
    learning.  With c the count of a token, N of all and V of different ones in the others, a token's
    base probability is (c + 1) / (N + V + 1).  Returns doc_id, held_out, n_tokens, n_known (c > 0),
    train_tokens (N), base_score and score for every row, also if its doc_id is null or repeated.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    texts = docs.select("doc_id", "text")
    learned = texts.where(~held_out)
    counts = staged(learned.mapInArrow(_count, "word long, kind long, n long")
                    .groupBy("word").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lexicon = Lexicon.of(counts, frequent, modelled)
    model = train(learned, lexicon)
    scored = staged(texts.mapInArrow(_score(lexicon, model), (
        "doc_id long, n_tokens long, known long, logs double, model double, rare array<long>"))
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("add")))
    more, add = F.coalesce("more", F.lit(0)), F.coalesce("add", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + add - F.col("n_tokens") * F.log10(F.lit(float(total + different + 1)))).alias("base_score"),
        (F.col("model") + add).alias("score"))
