import os
import random

import numpy as np
import pyarrow as pa

from clientele.llm import language, mixture, pieces, queries
from tests.llm.rows import odd_texts, prose, table


def test_language_of_held_out_texts(spark, sf001):
    docs = queries.documents(spark, sf001)
    found = queries.languages(spark, sf001)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_language(spark):
    texts = odd_texts() | {100 + i: " ".join(prose(i, 30)) for i in range(40)} | {99: "12 3-4 _"}
    rows = {r.doc_id: r for r in language.identify(table(spark, texts, {i: "en" for i in texts if i % 3})).collect()}
    assert set(rows) == set(texts)
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {3, 4, 5, 99}
    assert all(r.lang_pred == "und" and r.score == 0 for r in language.identify(table(spark, texts)).collect())
    assert not language.identify(table(spark, {})).collect()


def test_pieces_have_the_best_score_and_decode_to_the_text(spark):
    vocabulary = pieces.Vocabulary.load(queries.model_file())
    r = random.Random(5)
    texts = [t for t in odd_texts().values() if t and len(t) < 10_000]
    texts += ["".join(r.choice("abc the  ing\n\r▁é𝄞") for _ in range(r.randrange(60))) for _ in range(300)] + ["x" * 300, " ", "  a "]
    found = pieces.encode(vocabulary, pa.array(texts + [None]))
    for text, ids in zip(texts, found.to_pylist()):
        assert ids == pieces.best_pieces(vocabulary, b" " + text.encode() if text else b"")
    assert pieces.decode(vocabulary, found).to_pylist() == texts + [""]

    def best(text):  # tries every division
        known = {p: s for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.score)) if p and i not in vocabulary.byte_ids}
        top = [0.0]
        for j in range(1, len(text) + 1):
            top.append(max([top[j - 1] + vocabulary.byte_score] + [top[i] + known[text[i:j]] for i in range(j) if text[i:j] in known]))
        return top[-1]

    for text in texts[-80:-5]:
        ids = pieces.best_pieces(vocabulary, text.encode())
        score = sum(vocabulary.byte_score if i in vocabulary.byte_ids else vocabulary.score[i] for i in ids)
        assert abs(score - best(text.encode())) < 1e-6


def test_documents_survive_encoding(spark):
    texts = odd_texts()
    rows = pieces.encode_documents(table(spark, texts), queries.model_file()).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in texts.items()}
    assert all(r.n_pieces == len(r.pieces) for r in rows)
    assert not pieces.encode_documents(table(spark, {}), queries.model_file()).collect()


def test_weights_meet_the_targets(spark):
    r = random.Random(1)
    cells = [(f"s{i}", f"l{j}", f"t{k}", r.randrange(1, 1000) * (50 if i == 0 else 1)) for i in range(5) for j in range(3) for k in range(2)]
    df = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    rows = mixture.calibrate(df, 0.02, 0.5, {"lang": {"l0": 5, "l1": 3, "l2": 2}}).collect()
    total = sum(c[3] for c in cells)
    assert len(rows) == len(cells) and all(0 <= x.weight <= x.tokens for x in rows)
    for lang, part in (("l0", 0.5), ("l1", 0.3), ("l2", 0.2)):
        assert abs(sum(x.weight for x in rows if x.lang == lang) / (0.02 * total * part) - 1) < 0.01
    roots = {f"s{i}": sum(c[3] for c in cells if c[0] == f"s{i}") ** 0.5 for i in range(5)}
    for s, root in roots.items():
        assert abs(sum(x.weight for x in rows if x.source == s) / (0.02 * total * root / sum(roots.values())) - 1) < 0.01


def test_raking_agrees_with_a_plain_one_and_hands_on_what_is_missing(spark):
    """One source and one topic have less than their targets."""
    r = np.random.default_rng(4)
    tokens = r.integers(50_000, 60_000, (4, 3, 2)).astype(float)
    tokens[3] /= 40
    tokens[:, :, 1] /= 5
    cells = [(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k])) for i in range(4) for j in range(3) for k in range(2)]
    tokens = np.floor(tokens)
    targets = []
    for axis in range(3):
        sums = tokens.sum(axis=tuple(a for a in range(3) if a != axis))
        low, high = 0.0, 1e9
        for _ in range(200):
            low, high = (mid, high) if np.minimum(sums, (mid := (low + high) / 2) * sums**0.5).sum() < 0.5 * tokens.sum() else (low, mid)
        targets.append(np.minimum(sums, high * sums**0.5))
    weights = 0.5 * tokens
    for _ in range(500):
        for axis, target in enumerate(targets):
            sums = weights.sum(axis=tuple(a for a in range(3) if a != axis), keepdims=True)
            weights = np.minimum(tokens, weights * target.reshape([-1 if a == axis else 1 for a in range(3)]) / sums)
    got = mixture.calibrate(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), 0.5, 0.5, {}, tolerance=1e-5).collect()
    for x in got:
        assert abs(x.weight / weights[int(x.source[1]), int(x.lang[1]), int(x.topic[1])] - 1) < 0.01
    assert abs(sum(x.weight for x in got) / tokens.sum() - 0.5) < 0.005


def test_drawn_documents_follow_their_probability(spark):
    texts = odd_texts() | {i: " ".join(prose(i, 5 + i % 40)) + (" a@b" if i % 7 == 0 else "") for i in range(100, 3000)}
    rows = mixture.mix_sources(table(spark, texts), 0.5).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    drawn = sum(r.tokens for r in rows if r.drawn and r.doc_id >= 100)
    assert abs(drawn / sum(r.tokens * r.probability for r in rows if r.doc_id >= 100) - 1) < 0.1
    assert any(r.probability < 0.9 for r in rows) and not any(r.drawn for r in rows if not r.tokens)
    assert not mixture.mix_sources(table(spark, {})).collect()


def test_numeric_signs_are_no_letters():
    assert not any(map(language.has_letter, [None, "", "12 _ !", "½", "² ³ ①", "Ⅷ"]))
    assert all(map(language.has_letter, ["½ a", "ø", "語", "1ª"]))
