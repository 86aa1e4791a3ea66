import hashlib
import re

import duckdb
import xxhash

from clientele.llm import queries
from clientele.llm.exact import duplicate_groups
from clientele.llm.repeats import remove_repeats
from clientele.llm.simhash import close_pairs, near_duplicates
from tests.llm.rows import odd_texts, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_passages():
    a, b, c = prose(2, 200), prose(3, 180), prose(4, 55)
    return odd_texts() | {
        30: " ".join(a), 31: " ".join(a), 32: " ".join(b[:60] + a[20:90] + b[60:]), 33: "\n".join(b[:49] + c),
        34: " ".join(c + b[30:85]), 35: " ".join(a[:50]), 36: " ".join(a[:49]), 37: " ".join(a[100:180] + a[100:180]),
        29: " ".join(a[150:]), 38: " ".join(c[:49] + ["other"] + c[:50])}


def test_removed_words_match_a_comparison_of_all_windows(spark):
    texts, seen, expected = shared_passages(), {}, {}
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - 49):
            key = tuple(w[k : k + 50])
            seen[key] = min(seen.get(key, i), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if seen[tuple(w[k : k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    rows = remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected
    assert all(sum(s.end - s.start for s in r.repeats) == r.n_removed for r in rows)
    assert any(n for _, n, _ in expected.values())


def fingerprint(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    texts = shared_passages()
    base = prose(9, 400)
    for i in range(40):
        texts[100 + i] = " ".join(base[: 5 * i] + ["new"] + base[5 * i + 1 :])
    prints = {i: fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            component[a] = min(component[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {
        i: (prints[i], component[i]) for i in texts}


def test_crowded_blocks_lose_no_pair(spark):
    values = [(1 << 63) - 5 ^ (i * 0x10204081) & 0xFFFFF000FFF for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    for crowded in (5, 10_000):
        rows = close_pairs(df, crowded=crowded).collect()
        assert {(r.a, r.b) for r in rows} == expected and len(rows) == len(expected)


def test_exact_duplicates(spark, sf001):
    texts = shared_passages()
    same = {}
    for i, t in texts.items():
        same.setdefault(t or "", []).append(i)
    rows = duplicate_groups(table(spark, texts)).collect()
    assert {tuple(r) for r in rows} == {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for i in g}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    assert sorted(map(tuple, queries.exact_duplicates(spark, sf001).collect())) == sorted(
        con.execute(queries.EXACT_DUPLICATES_SQL).fetchall())


def test_repeated_rows_and_missing_ids_give_a_row_each(spark):
    a, b = " ".join(prose(7, 80)), " ".join(prose(8, 80))
    docs = table(spark, {1: a, 2: a, 3: b + " " + a})
    odd = docs.union(docs).union(docs.where("doc_id = 3").selectExpr("cast(null AS long)", *docs.columns[1:]))
    rows = remove_repeats(odd).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [
        (0, 160, 0), (1, 80, 0), (1, 80, 0), (2, 80, 80), (2, 80, 80), (3, 160, 80), (3, 160, 80)]


def test_empty_table(spark):
    empty = table(spark, {})
    assert not remove_repeats(empty).collect() and not near_duplicates(empty).collect() and not duplicate_groups(empty).collect()
