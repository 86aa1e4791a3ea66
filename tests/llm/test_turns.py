import hashlib
import itertools
import random
import re

import pytest

from clientele.llm import turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain(rows):
    """Faults, cost, edits and repaired turns of one conversation by trying all edits (few turns only)."""
    seen, faults = set(), []
    for _, role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("b" if not ink else "d" if (role, text) in seen else "t" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    choices = [[("I" * k + e) for k in range(3) for e in ("D" if f in ("b", "d") and f else "DKR")] for f in faults]
    for parts in itertools.product(*choices, ["", "I", "II"]):
        last, cost, out, left = "", 0, [], iter(zip(rows, faults))
        for edit in "".join(parts):
            (_, role, text), fault = next(left) if edit != "I" else ((0, "", ""), "")
            if edit == "D":
                cost += 3
                continue
            now = role[:1] if edit == "K" else NEXT[last]
            if now not in ("s", "u", "a") or (now == "s" and last) or (now != "s" and now != NEXT[last]):
                break
            cost += {"K": 0, "R": 2, "I": 2}[edit] + (fault == "t")
            out.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[now]}:{text}")
            last = now
        else:
            if last in ("", "a") and (best is None or (cost, "".join(parts)) < best[:2]):
                best = cost, "".join(parts), "\n".join(out)
    initials = [r[1][:1] for r in rows]
    return (faults.count("b"), faults.count("d"), faults.count("t"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest())


def made_up(seed, most):
    """Made-up turns with all faults."""
    r = random.Random(seed)
    return [(t if r.random() < 0.9 else None, r.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
             r.choice(["Yes.", "No", " ", "", "Why? ", "ok!", "é\n"])) for t in range(r.randrange(1, most))]


@pytest.mark.parametrize("most", [1, 2, 10_000])
def test_the_cheapest_of_all_edits_is_found(spark, most):
    """Also if conversations are cut into stretches of one or two turns."""
    rows = {i: made_up(i, 6) for i in range(150)}
    table = spark.createDataFrame([(i, *t, "x") for i, ts in rows.items() for t in ts],
                                  "conv_id long, turn long, role string, text string, whole string")
    found = turns.report(turns.repair(table, most)).collect()
    assert sorted(r.conv_id for r in found) == sorted(rows)
    for r in found:
        ordered = sorted(rows[r.conv_id], key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert tuple(r)[1:] == plain(ordered), ordered


def test_grammar_keeps_the_sequences():
    r = random.Random(3)
    words = [bytes(r.choice([4, 4, 6, 5, 8]) for _ in range(r.randrange(1, 60))) for _ in range(300)] + [b"\4" * 99]
    rules, short = turns.compress(words)
    expand = lambda x: bytes([x]) if x <= 8 else expand(rules[x - 9][0]) + expand(rules[x - 9][1])
    assert len(rules) > 20 and sum(map(len, short)) < 0.6 * sum(map(len, words))
    assert [b"".join(expand(int(x)) for x in s) for s in short] == words


def test_odd_conversations(spark):
    """Made-up rows: null ids, roles, texts and turns, repeated rows, very long texts and conversations."""
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi."), (1, None, None, None), (2, 0, "user", "x" * 300_000 + "."),
            (3, 1, "user", "a."), (3, 1, "user", "a."), (3, 4, "assistant", "b.")]
    rows += [(4, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(5000)]
    table = spark.createDataFrame(rows, schema)
    found = {r.conv_id: r for r in turns.report(turns.repair(table, 700)).collect()}
    assert {k: (r.cost, r.audit) for k, r in found.items() if k != 4} == {None: (0, "KK"), 1: (3, "D"), 2: (2, "KI"), 3: (3, "KDK")}
    whole = "\n".join(f"{role}:{text}" for _, _, role, text in rows[-5000:])
    assert found[4].audit == "K" * 5000 and found[4].repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert {r.conv_id: r.gaps for r in turns.missing_turns(table).collect()} == {None: 0, 1: 0, 2: 0, 3: 2, 4: 0}
    assert not turns.report(turns.repair(table.limit(0))).collect()
