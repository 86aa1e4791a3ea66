import math
import re
import zlib
from collections import Counter

import numpy as np

from clientele.llm import queries
from clientele.llm.gated import GatedModel
from clientele.llm.scoring import Lexicon, most_frequent, score_documents, train
from tests.llm.rows import odd_texts, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_probabilities_add_up_and_the_state_is_carried():
    model = GatedModel(100, 3, 8)
    state = np.random.default_rng(0).standard_normal((1, 8)).astype(np.float32)
    every = np.exp(model.log_probability(np.repeat(state, 103, axis=0), np.arange(103)))
    assert abs(every.sum() - 1) < 1e-4
    texts = [np.random.default_rng(i).integers(0, 103, n) for i, n in enumerate((5, 200, 1, 64, 33))]
    expected = []
    for text in texts:
        state, total = np.zeros((1, 8), np.float32), 0.0
        for token in text:
            total += model.log_probability(state, np.array([token]))[0]
            state = model.step(state, np.array([token]))[0]
        expected.append(total)
    got = model.score(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(got, expected, rtol=1e-4)


def test_gradients_agree_with_differences():
    model, r = GatedModel(70, 2, 4, seed=3), np.random.default_rng(1)
    tokens, fresh = r.integers(0, 72, (6, 5)), r.random((6, 5)) < 0.2
    fresh[0] = True
    real = r.random((6, 5)) < 0.9

    def loss():
        state, total = np.zeros((5, 4), np.float32), 0.0
        for token, first, counts in zip(tokens, fresh, real):
            state = np.where(first[:, None], np.float32(0), state)
            total -= (model.log_probability(state, token).astype(np.float64) * counts).sum()
            state = model.step(state, token)[0]
        return total / real.sum()

    grads = model.gradients(np.zeros((5, 4), np.float32), tokens, fresh, real)[0]
    model.weights *= 1  # the layers are views of this vector
    for i in np.argsort(-np.abs(grads))[::25][:40]:
        before, ends = model.weights[i], []
        for step in (1e-2, -1e-2):
            model.weights[i] = before + step
            ends.append(loss())
        model.weights[i] = before
        assert abs((ends[0] - ends[1]) / 2e-2 - grads[i]) < 2e-3 + 0.02 * abs(grads[i])


def test_base_scores_match_counts_of_all_words(spark):
    texts = odd_texts() | {i: " ".join(prose(i, 5 + i % 90, 20 * i)) for i in range(30, 200)}
    tokens = {i: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in tokens.items() if not held_out[i] for w in t)
    n, v = counts.total(), len(counts)
    for frequent, modelled in ((100_000, 2048), (40, 10)):
        rows = {r.doc_id: r for r in score_documents(table(spark, texts), frequent, modelled).collect()}
        assert set(rows) == set(texts)
        for i, r in rows.items():
            base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[i])
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
                held_out[i], len(tokens[i]), sum(w in counts for w in tokens[i]), n)
            assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert not score_documents(table(spark, {})).collect()


def test_the_model_tells_more_than_counts(spark, sf001):
    rows = [r for r in queries.language_model_scores(spark, sf001).collect() if r.held_out]
    per_token = [sum(getattr(r, c) for r in rows) / sum(r.n_tokens for r in rows) for c in ("base_score", "score")]
    assert per_token[1] > per_token[0] + 0.05, per_token


def test_the_most_frequent_words_are_taken(spark):
    counts = [(i * 7919, 0, 1 + 100_000 // (i + 1) ** 2) for i in range(5000)]
    df = spark.createDataFrame(counts, "word long, kind long, n long")
    for most in (0, 10, 1000, 5000):
        taken = {r.word: r.n for r in most_frequent(df, most).collect()}
        assert 0.9 * most <= len(taken) <= most
        left = [n for word, _, n in counts if word not in taken]
        assert not taken or not left or min(taken.values()) >= 0.98 * max(left) - 1


def test_the_model_learns_from_every_text_to_its_end(spark):
    counts = spark.createDataFrame([(0, 0, 40), *((i, 0, 40) for i in range(1, 9))], "word long, kind long, n long")
    lexicon = Lexicon.of(counts, 100, 100)
    texts = {i: " ".join(prose(i, 900)) for i in range(40)}
    weights = train(table(spark, texts).coalesce(2), lexicon, rounds=1).weights
    for i in (0, 17, 39):
        other = texts | {i: texts[i] + " ß"}
        assert not np.array_equal(weights, train(table(spark, other).coalesce(2), lexicon, rounds=1).weights)
    assert np.array_equal(weights, train(table(spark, texts).coalesce(2), lexicon, rounds=1).weights)


def test_rows_without_an_id_of_their_own_are_scored_one_by_one(spark):
    texts = [(i, " ".join(prose(i, 60))) for i in range(20)] + [(1, "w1 w2 w3"), (1, "w4 w5"), (None, "w6 w7 w8 w9")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    few, all_ = (sorted((r.doc_id is None, r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6))
                        for r in score_documents(docs, frequent, 10).collect()) for frequent in (40, 100_000))
    assert few == all_ and len(few) == len(texts) and few[-1][2:4] == (5, 5)
