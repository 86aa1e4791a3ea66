import os
import random

import numpy as np
from tokenizers import Tokenizer

from clientele.llm import merges
from tests.llm.rows import odd_texts, table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_are_those_of_the_tokenizers_library(spark):
    r = random.Random(1)
    signs = ["a", "b", "the", "'s", "S", "ING", "1", "\n", "\r", "▁", "é", "Σ", "𝄞", "İ", "\u0301", "-_", " ", " ", "<|endoftext|>", "中文"]
    texts = odd_texts() | {100 + i: "".join(r.choice(signs) for _ in range(r.randrange(60))) for i in range(500)}
    texts |= {50: "x" * 5000, 51: "ab中" * 700, 52: "ΑΣ<|endoftext|><|endof"}
    library = Tokenizer.from_file(FILE)
    rows = merges.encode_documents(table(spark, texts), FILE).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert not merges.encode_documents(table(spark, {}), FILE).collect()


def test_long_words_merge_as_short_ones_do(monkeypatch):
    known = merges.Merges.load(FILE)
    parts = [known.inside[b] for b in ("ab中qxthe" * 60).encode()]
    quick = known.merge(list(parts))
    monkeypatch.setattr(merges, "_SHORT", 10**9)
    assert known.merge(list(parts)) == quick
