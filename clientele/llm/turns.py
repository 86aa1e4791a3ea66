"""Repairing conversations: which turns to keep, give another speaker, delete or add at the lowest cost.

A sound conversation is an optional system turn, then user and assistant in turn, ending with the assistant.
What an edit costs depends only on a turn's speaker and fault, so a conversation is a word over nine symbols, and
corpora repeat the same few sequences.  These are compressed by a grammar (Re-Pair: the most frequent pair of neighbours
becomes a symbol of its own, again and again).  For each symbol one small table holds the cheapest way from each
state to each other; the table of a rule is the min-plus product of its two parts' tables, worked out once for all
conversations that contain it.

Turns are sorted across tasks by conversation and turn.  A conversation that lies in several tasks, or is very long,
is handled in stretches, whose tables are multiplied in order; so no task has to hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clientele.runtime import staged

#: Between turns, the conversation has no turn yet, or its last one is the system's, the user's or the assistant's.
NEW, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that an added or reassigned turn gets in each state, and the state after it.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAME = {USER: "user", ASSISTANT: "assistant"}
#: States in which a kept turn of each speaker may follow.
_MAY_FOLLOW = {SYSTEM: {NEW}, USER: {NEW, SYSTEM, ASSISTANT}, ASSISTANT: {USER}}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_LEGAL = {"su", "ua", "au"}
_INK = re.compile(r"[^\x20\x09-\x0D]")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: The symbol of turns that have to go; others are twice the speaker, plus 1 if truncated.
_GONE = 8

# A table is a dictionary: (state before, state after) -> (cost, edits).  Edits are a rope: a string or a pair of ropes.


def _text(rope) -> str:
    out, todo = [], [rope]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(x)
        else:
            todo += (x[1], x[0])
    return "".join(out)


def _less(a, b) -> bool:
    """Whether rope ``a`` comes before ``b``; where both go on with the same part, it is skipped as a whole."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            x, y = x[n:], y[n:]
            left += [x] if x else []
            right += [y] if y else []
        else:
            left += (x,) if isinstance(x, str) else (x[1], x[0])
            right += (y,) if isinstance(y, str) else (y[1], y[0])
    return bool(right)


def _offer(table: dict, way: tuple[int, int], cost: int, edits) -> None:
    known = table.get(way)
    if known is None or cost < known[0] or (cost == known[0] and _less(edits, known[1])):
        table[way] = cost, edits


def product(a: dict, b: dict) -> dict:
    """The cheapest ways through two tables, one after the other; of equal costs the edits that sort first."""
    out: dict = {}
    for (start, middle), (cost, edits) in a.items():
        for (also, end), (more, others) in b.items():
            if also == middle:
                _offer(out, (start, end), cost + more, (edits, others))
    return out


def one_turn(symbol: int) -> dict:
    """The table of a single turn, with the turns that may be added before it."""
    out: dict = {}
    for start in range(4):
        state, added = start, ""
        for _ in range(3):
            paid = 2 * len(added)
            _offer(out, (start, state), paid + 3, added + "D")
            if symbol != _GONE:
                speaker, cut = divmod(symbol, 2)
                if state in _MAY_FOLLOW.get(speaker, ()):
                    _offer(out, (start, speaker), paid + cut, added + "K")
                _offer(out, (start, _NEXT[state]), paid + cut + 2, added + "R")
            state, added = _NEXT[state], added + "I"
    return out


#: What it takes to end a conversation in each state.
ENDING = {(NEW, ASSISTANT): (0, ""), (SYSTEM, ASSISTANT): (4, "II"), (USER, ASSISTANT): (2, "I"), (ASSISTANT, ASSISTANT): (0, "")}


def compress(sequences: list[bytes], least: int = 8) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules (from symbol 9 on) and the sequences written with them; pairs met fewer than ``least`` times stay apart."""
    flat = np.concatenate([np.r_[np.frombuffer(s, np.uint8).astype(np.int64), -1] for s in sequences])
    rules: list[tuple[int, int]] = []
    while True:
        pair = np.where((flat[:-1] >= 0) & (flat[1:] >= 0), flat[:-1] << 32 | flat[1:], -1)
        found, count = np.unique(pair[pair >= 0], return_counts=True)
        if not len(found) or count.max() < least:
            break
        best = int(found[count.argmax()])
        at = np.flatnonzero(pair == best)
        if best >> 32 == best & 0xFFFFFFFF:  # in a run of equal symbols every other pair overlaps the one before
            first = np.r_[True, np.diff(at) > 1]
            begin = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - begin) % 2 == 0]
        flat[at] = _GONE + 1 + len(rules)
        flat = np.delete(flat, at + 1)
        rules.append((best >> 32, best & 0xFFFFFFFF))
    return rules, np.split(flat[flat >= 0], np.cumsum(np.diff(np.r_[-1, np.flatnonzero(flat < 0)]) - 1)[:-1])


def tables(sequences: list[bytes]) -> dict[bytes, dict]:
    """The table of each different sequence of symbols (none of them empty)."""
    different = sorted(set(sequences))
    if not different:
        return {}
    rules, short = compress(different)
    known = [one_turn(symbol) for symbol in range(_GONE + 1)]
    for a, b in rules:
        known.append(product(known[a], known[b]))
    return {s: reduce(product, (known[symbol] for symbol in symbols)) for s, symbols in zip(different, short)}


def _key(role: str, text: str) -> bytes:
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()


def _faults(roles: list[str], texts: list[str], seen: list[bytes] | None) -> list[int]:
    """The first fault of each turn (0: none); ``seen`` are keys of turns in earlier stretches."""
    met, earlier, out = set(), set(seen or ()), []
    for turn in zip(roles, texts):
        ink = _INK.findall(turn[1][-64:]) or _INK.findall(turn[1])
        again = turn in met or (bool(earlier) and _key(*turn) in earlier)
        out.append(BLANK if not ink else DUPLICATE if again else TRUNCATED if ink[-1] not in ".!?" else 0)
        met.add(turn)
    return out


def _repaired(roles: list[str], texts: list[str], edits: str, state: int) -> str:
    """The turns after the edits, as ``role:text`` lines."""
    out, turns = [], zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            state = _INITIALS[role[0]] if edit == "K" else _NEXT[state]
            out.append(f"{role if edit == 'K' else _NAME[state]}:{text}")
    return "\n".join(out)


def _stretches(most: int):
    """Sorted turns to one row for each conversation, or for every ``most`` turns of a very long one."""

    def rows(table: pa.Table, edges: np.ndarray, first: int) -> pa.RecordBatch:
        n, task = len(edges) - 1, TaskContext.get().partitionId()
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), table[c].combine_chunks()) for c in ("role", "text")]
        return pa.record_batch([table["conv_id"].combine_chunks().take(pa.array(edges[:-1])),
                                pa.array((task << 40) + first + np.arange(n)), *lists], ["conv_id", "at", "roles", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, given = None, 0
        for batch in batches:
            table = pa.concat_tables([held, pa.table(batch)] if held else [pa.table(batch)])
            ids = table["conv_id"].combine_chunks()
            new = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
            new = new | (np.diff(ids.is_null().to_numpy(zero_copy_only=False).astype(np.int8)) != 0)
            edges = np.r_[0, np.flatnonzero(new) + 1]
            if len(table) - edges[-1] >= most:
                edges = np.r_[edges, len(table)]
            held = table.slice(edges[-1])
            if len(edges) > 1:
                yield rows(table.slice(0, edges[-1]), edges, given)
                given += len(edges) - 1
        if held:
            yield rows(held, np.r_[0, len(held)], given)

    return run


_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_WAYS = "array<struct<start: int, end: int, cost: long, edits: string>>"


def finish(table: dict) -> tuple[int, str]:
    """Cost and edits of the cheapest sound conversation; one without turns is sound too."""
    cost, edits = product({k: v for k, v in table.items() if k[0] == NEW}, ENDING)[NEW, ASSISTANT]
    return cost, _text(edits)


def _judged(rows: list[dict]) -> Iterator[tuple[dict, dict, dict]]:
    """Each stretch with its counts of faults and its table."""
    faults = [_faults(r["roles"], r["texts"], r.get("seen")) for r in rows]
    words = [bytes(_GONE if f in (BLANK, DUPLICATE) else 2 * _INITIALS.get(role[:1], 0) + (f == TRUNCATED)
                   for f, role in zip(found, r["roles"])) for r, found in zip(rows, faults)]
    known = tables(words)
    for r, word, found in zip(rows, words, faults):
        illegal = sum(a[:1] + b[:1] not in _LEGAL for a, b in zip(r["roles"], r["roles"][1:]))
        yield r, dict(zip(_COUNTS, [*(found.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal])), known[word]


def _settle(schema: pa.Schema):
    """Whole conversations: faults, cheapest edits and what they leave."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, done = [], {}
            for r, counts, table in _judged(batch.to_pylist()):
                if id(table) not in done:
                    done[id(table)] = finish(table), table
                cost, audit = done[id(table)][0]
                out.append(counts | {"conv_id": r["conv_id"], "at": r["at"], "cost": cost, "audit": audit,
                                     "repaired": _repaired(r["roles"], r["texts"], audit, NEW)})
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _survey(schema: pa.Schema):
    """Stretches of longer conversations: faults, and the table of all ways through them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([counts | {
                "conv_id": r["conv_id"], "key": r["key"], "at": r["at"], "turns": len(r["roles"]), "head": r["roles"][0][:1],
                "tail": r["roles"][-1][:1], "ways": [{"start": a, "end": b, "cost": c, "edits": _text(e)} for (a, b), (c, e) in table.items()],
            } for r, counts, table in _judged(batch.to_pylist())], schema)

    return run


def _deal(schema: pa.Schema):
    """The edits that are cheapest for a whole conversation, dealt to its stretches."""

    def run(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in group for r in batch.to_pylist()), key=lambda r: r["at"])
        for r in rows:
            r["table"] = {(w["start"], w["end"]): (w["cost"], w["edits"]) for w in r["ways"]}
        edits = finish(reduce(product, (r["table"] for r in rows), {(NEW, NEW): (0, "")}))[1]
        ends = [m.end() for m in re.finditer("I*[^I]", edits)]
        out, state, begin, turns, last = [], NEW, 0, 0, None
        for r in rows:
            turns += r["turns"]
            piece = edits[begin : ends[turns - 1]]
            end, cost = next((b, c) for (a, b), (c, e) in r["table"].items() if a == state and e == piece)
            out.append({"key": r["key"], "at": r["at"], "state": state, "cost": cost, "audit": piece,
                        "crossing": int(last is not None and last + r["head"] not in _LEGAL)})
            state, begin, last = end, ends[turns - 1], r["tail"]
        out[-1]["cost"] += ENDING[state, ASSISTANT][0]
        out[-1]["audit"] += ENDING[state, ASSISTANT][1]
        yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _write(schema: pa.Schema):
    """What the dealt edits leave of each stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([
                r | {"repaired": _repaired(r["roles"], r["texts"], r["audit"], r["state"])} for r in batch.to_pylist()], schema)

    return run


def repair(turns: DataFrame, most: int = 10_000) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by turn (nulls first), then role and text.  A turn's first fault counts: *blank* (white space only),
    *duplicate* (role and text stood earlier in the conversation) or *truncated* (doesn't end with . ! or ?).  Keeping a
    turn costs 0 (edit K), making it the user's or the assistant's 2 (R), deleting it 3 (D, a must for blank
    turns and duplicates), adding an empty turn 2 (I); truncated turns that stay add 1.  Of equally cheap edits those that
    sort first are taken.

    Returns conv_id, at, whole, the number of turns with each fault, ``illegal`` (neighbours that can't follow each
    other), cost, audit (the edits) and repaired (``role:text`` lines).  Conversations have one row (``whole``) but for those
    that lie in several tasks or have more than ``most`` turns: these have one for each stretch, ordered by ``at``, and their
    counts, costs and edits add up.  A null role or text counts as empty, a null conv_id as a conversation of its own.
    """
    spark, empty = turns.sparkSession, F.lit("")
    kind = turns.select("conv_id").dtypes[0][1]
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
               .repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text"))
    stretches = staged(ordered.drop("turn").mapInArrow(_stretches(most), f"conv_id {kind}, at long, roles array<string>, texts array<string>")
                       .withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), empty)), "stretches")
    several = stretches.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")

    counted = ", ".join(f"{c} long" for c in [*_COUNTS, "cost"])
    result = f"conv_id {kind}, at long, {counted}, audit string, repaired string"
    arrow = lambda ddl: to_arrow_schema(spark.createDataFrame([], ddl).schema)
    whole = stretches.join(several, "key", "left_anti").drop("key").mapInArrow(_settle(arrow(result)), result)

    parts = staged(stretches.join(several, "key", "left_semi"), "long-conversations")
    turn = F.explode(F.array_distinct(F.transform(F.arrays_zip("roles", "texts"), lambda x: F.unhex(F.sha2(
        F.concat(F.char_length(x["roles"]).cast("string"), F.lit(":"), x["roles"], x["texts"]), 256)))))
    met = parts.select("key", "at", turn.alias("turn"))
    first = met.groupBy("key", "turn").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    seen = met.join(first, ["key", "turn"]).where("at > first").groupBy("key", "at").agg(F.collect_list("turn").alias("seen"))
    survey = f"conv_id {kind}, key string, at long, turns long, head string, tail string, {counted}, ways {_WAYS}"
    surveyed = staged(parts.join(seen, ["key", "at"], "left").mapInArrow(_survey(arrow(survey)), survey), "ways")
    dealt = "key string, at long, state int, cost long, audit string, crossing long"
    deal = surveyed.select("key", "at", "turns", "head", "tail", "ways").groupBy("key").applyInArrow(_deal(arrow(dealt)), dealt)
    counts = surveyed.select("key", "at", *_COUNTS)
    edited = (parts.join(counts, ["key", "at"]).join(deal, ["key", "at"])
              .withColumn("illegal", F.col("illegal") + F.col("crossing")).drop("key", "crossing").mapInArrow(_write(arrow(result)), result))
    columns = ["conv_id", "at", "whole", *_COUNTS, "cost", "audit", "repaired"]
    return whole.withColumn("whole", F.lit(True)).select(columns).union(edited.withColumn("whole", F.lit(False)).select(columns))


def _joined(schema: pa.Schema):
    """Sorted stretches to one row for each conversation; their text passes by and is never held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total, digest, audit, begun = None, {}, None, [], False
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if not total or r["conv_id"] != key:
                    if total:
                        done.append(total | {"conv_id": key, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
                    key, total, digest, audit, begun = r["conv_id"], dict.fromkeys([*_COUNTS, "cost"], 0), hashlib.sha256(), [], False
                total = {c: n + r[c] for c, n in total.items()}
                audit.append(r["audit"])
                if r["audit"].strip("D"):
                    digest.update((("\n" if begun else "") + r["repaired"]).encode())
                    begun = True
            yield pa.RecordBatch.from_pylist(done, schema)
        if total:
            yield pa.RecordBatch.from_pylist([total | {"conv_id": key, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}], schema)

    return run


def missing_turns(turns: DataFrame) -> DataFrame:
    """How many turn numbers are missing between each conversation's first and last one (``gaps``; 0 without numbers)."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))


def report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returned: its faults, cost and edits, and a digest of its repaired turns."""
    columns = ["conv_id", *_COUNTS, "cost", "audit", "repaired_sha256"]
    one = repaired.where("whole").withColumn("repaired_sha256", F.sha2("repaired", 256)).select(columns)
    schema = one.schema
    more = (repaired.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "at")
            .mapInArrow(_joined(to_arrow_schema(schema)), schema))
    return one.union(more.select(columns))
