import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from clientele.llm import merkle
from clientele.llm.sharding import shard_by_bytes
from tests.llm.rows import odd_texts, prose, table


def check_shards(texts, rows, shards, spread):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, sizes, homes = defaultdict(list), np.zeros(shards), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[data].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sizes.max() - sizes.min() <= spread * sizes.mean()
    return {k: len(v) for k, v in homes.items()}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = {i: " ".join(prose(i % 2000, 20 + i % 50)) for i in range(2600)}
    texts |= {10_000 + i: "a common text of several words" for i in range(3000)}
    homes = check_shards(texts, shard_by_bytes(table(spark, texts), 8).collect(), 8, 0.05)
    assert homes.pop(b"a common text of several words") > 1 and set(homes.values()) == {1}


def test_odd_texts_are_sharded(spark):
    check_shards(odd_texts(), shard_by_bytes(table(spark, odd_texts()), 3).collect(), 3, 3)
    assert not shard_by_bytes(table(spark, {})).collect()


def test_edit_study(spark):
    texts = odd_texts() | {i: "\n".join(" ".join(prose(100 * i + k, 12)) for k in range(i % 9)) for i in range(100, 400)}
    docs = table(spark, texts)
    order = sorted(texts)
    for df in (merkle.edit_study(docs), merkle.with_next(docs, 40).mapInArrow(merkle._compare, merkle.edit_study(docs).schema)):
        rows = {r.doc_id: r for r in df.collect()}
        assert sorted(rows) == order
        for i, j in zip(order, order[1:] + order[:1]):
            own, after = texts[i] or "", texts[j] or ""
            edited = own[: len(own) - len(own) // 4] + after[: len(own) // 4]
            assert (rows[i].n_chars, rows[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
            assert [rows[i].fingerprint, rows[i].edited_fingerprint] == merkle.fingerprints(pa.array([own, edited]))
            assert (rows[i].fingerprint == rows[j].fingerprint) == (own == after)
            if len(own) > 400:
                assert rows[i].near_edited > 0.5 and (own[:99] == after[:99] or rows[i].near_next < 0.2)
    assert not merkle.edit_study(table(spark, {})).collect()


def test_differing_branches_locate_an_edit():
    lines = [" ".join(prose(k, 15)) for k in range(60)]
    changed = lines[:37] + ["something else"] + lines[38:]
    a, b = merkle.fingerprints(pa.array(["\n".join(lines), "\n".join(changed)]))
    assert merkle.changed_paragraphs(a, b) == [37] and not merkle.changed_paragraphs(a, a)


def test_long_unrelated_texts_are_not_alike():
    a, b = merkle.fingerprints(pa.array([" ".join(prose(seed, 100_000, 10**9)) for seed in (1, 2)]))
    assert merkle.likeness(a, b) < 0.001
