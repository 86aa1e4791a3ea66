import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clientele.llm.collocations import _indexed, _packed, collocations
from tests.llm.rows import odd_texts, table


def plain(texts, langs, least, covered, first):
    counts, n = defaultdict(Counter), Counter()
    for i, text in texts.items():
        lang = langs.get(i) or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\t]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[j : j + k]) for j in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        longer, rows = Counter(), []
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for q in (p[:2], p[1:]):
                    longer[q] = max(longer[q], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (longer[p] and 100 * longer[p] >= covered * a):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:first])]
    return sorted(out)


@pytest.mark.parametrize("shard", [50, 1 << 20])
def test_phrases_are_those_of_a_plain_count(spark, shard):
    r = random.Random(2)
    texts = odd_texts() | {100 + i: "".join(r.choice(["a", "B", "the", "of", "é", "Ω", "x-y", "𝄞"]) + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"])
                                            for _ in range(r.randrange(80))) for i in range(300)}
    langs = {i: r.choice(["en", "de", None]) for i in texts}
    for least, covered, first in ((3, 50, 2000), (10, 20, 7)):
        rows = collocations(table(spark, texts, langs), least, covered, first, shard).collect()
        assert sorted(map(tuple, rows)) == plain(texts, langs, least, covered, first)
    assert not collocations(table(spark, {})).collect()


def test_pairs_keep_their_place_when_a_shuffle_reorders_the_words():
    numbers = np.array([1, 2, 3, 1, 2, 0, 3, 1, 0], "<i4")

    def pairs(*order):
        known = {"place": pa.array([[i for i in order]])[0], "id": pa.array([[10 * i for i in order]])[0]}
        index, ids = _indexed({"numbers": pa.py_buffer(_packed(numbers)), "size": pa.scalar(len(numbers)), **known})
        return [tuple(p) for p in zip(*(ids[w] for w in index.words(index.pairs()[0], 2)))]

    assert pairs(0, 1, 2) == pairs(2, 0, 1) == [(0, 10), (10, 20), (20, 0)]
