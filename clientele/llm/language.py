"""Language of texts by a small convolutional network over bytes.

Filters of several widths slide over embedded bytes, the strongest response of each filter in a window
goes to a softmax over the languages.  The network is trained in numpy on a bounded sample
of labelled texts and then applied to every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.words import slices, text_bytes

WINDOW = 256
#: Letters, and signs such as fractions and raised digits, which are told apart afterwards.
_LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


@dataclass
class ByteNetwork:
    """``embedding``: byte to vector; ``filters``: (widest * vector, filter); then the softmax.

    A narrower filter has zeros behind its width (``reach`` is 0 there), so one product serves all widths.
    """

    labels: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    reach: np.ndarray

    @classmethod
    def fresh(cls, labels: list[str], widths=(2, 3, 4, 5), each: int = 16, vector: int = 8, seed: int = 0):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        reach = (np.arange(max(widths) * vector)[:, None] < np.repeat(widths, each) * vector).astype(np.float32)
        n = reach.shape[1]
        return cls(labels, r.standard_normal((256, vector)).astype(np.float32), draw(*reach.shape) * reach,
                   np.zeros(n, np.float32), draw(n, len(labels)), np.zeros(len(labels), np.float32), reach)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.out, self.out_bias]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """All runs of embedded bytes as long as the widest filter."""
        x = self.embedding[windows]
        n, length, vector = x.shape
        size = self.filters.shape[0]
        return np.lib.stride_tricks.as_strided(x, (n, length - size // vector + 1, size), x.strides)

    def _forward(self, windows: np.ndarray):
        patches = self._patches(windows)
        response = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)
        hidden = np.maximum(response.max(axis=1) + self.bias, 0)
        z = hidden @ self.out + self.out_bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True), hidden, response, patches

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each label, for each window of bytes."""
        return self._forward(windows)[0]

    def gradients(self, windows: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        p, hidden, response, patches = self._forward(windows)
        p[np.arange(len(p)), label] -= 1
        p /= len(p)
        back = (p @ self.out.T) * (hidden > 0)
        row, at = np.arange(len(p))[:, None], response.argmax(axis=1)
        filters = np.einsum("bfw,bf->wf", patches[row, at], back) * self.reach
        vector = self.embedding.shape[1]
        spread = (back[:, :, None] * self.filters.T).reshape(-1, vector)
        used = windows[row[:, :, None], at[:, :, None] + np.arange(self.filters.shape[0] // vector)].reshape(-1)
        embedding = np.stack([np.bincount(used, spread[:, i], 256) for i in range(vector)], axis=1)
        return [embedding, filters, back.sum(axis=0), hidden.T @ p, p.sum(axis=0)]

    def fit(self, windows: np.ndarray, label: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 3e-3, seed: int = 0):
        """Adam over shuffled batches; small samples are gone through more often, for 400 batches in all."""
        epochs = max(epochs, -(-400 * batch // max(1, len(windows))))
        r, step = np.random.default_rng(seed), 0
        first = [np.zeros_like(p) for p in self.parameters()]
        second = [np.zeros_like(p) for p in self.parameters()]
        for _ in range(epochs):
            order = r.permutation(len(windows))
            for i in range(0, len(order), batch):
                step += 1
                some = order[i : i + batch]
                for p, g, m, v in zip(self.parameters(), self.gradients(windows[some], label[some]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text in windows of WINDOW bytes (the last one filled up with zeros), the row and size of each."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[:-1][row] + nth * WINDOW
    real = np.minimum(WINDOW, offsets[1:][row] - start)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < real[:, None]
    return np.where(inside, np.r_[data, np.uint8(0)][np.where(inside, at, len(data))], 0).astype(np.uint8), row, real


def train(labelled: DataFrame, per_language: int = 2000) -> ByteNetwork | None:
    """Learns from columns text and lang of ``labelled``; None if no row has both.

    Of each language about ``per_language`` documents are drawn, and from each a passage of
    one window at random, so the driver never holds more than that.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    chance = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    place = F.expr("1 + pmod(xxhash64(doc_id, 1), greatest(1, char_length(text) - 255))").cast("int")
    sample = (known.where(F.expr("pmod(xxhash64(doc_id), 1000000) / 1000000D") < chance[F.col("lang")])
              .select("doc_id", "lang", F.substring("text", place, F.lit(WINDOW)).alias("text"))
              .limit(2 * per_language * len(counts)).toPandas().sort_values("doc_id"))
    labels = sorted(counts)
    windows, row, _ = windows_of(pa.array(sample["text"], pa.string()))
    label = np.array([labels.index(x) for x in sample["lang"]])[row]
    return ByteNetwork.fresh(labels).fit(windows, label)


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score of every text: the mean probability over all its windows.

    ``und`` with score 0 if the text is null or has no letter, or if there is no network.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            lettered = np.array([bool(network) and has_letter(t) for t in part["text"].to_pylist()])
            windows, row, real = windows_of(part["text"])
            total = np.zeros((len(lettered), len(network.labels) if network else 1))
            for i in range(0, len(row) if network else 0, 32):
                some = slice(i, i + 32)
                np.add.at(total, row[some], network.probabilities(windows[some]) * real[some, None])
            total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            best = total.argmax(axis=1)
            names = np.array(network.labels if network else ["und"], object)[best]
            yield pa.record_batch([part["doc_id"], pa.array(np.where(lettered, names, "und"), pa.string()),
                                   pa.array(np.where(lettered, total.max(axis=1), 0.0).clip(0, 1))],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify(docs: DataFrame, per_language: int = 2000) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    A third of the documents (crc32 of the doc_id as text, modulo 3, is 1) is held out: the network never
    learns from these, so their labels can measure it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = predict(docs, train(docs.where(~held_out), per_language))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
