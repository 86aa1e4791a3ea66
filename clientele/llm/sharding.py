"""Shards of nearly equal bytes, cut at splitters sampled from the data."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.runtime import staged

_SCHEMA = "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int"


def _splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut ``rows`` into about ``ranges`` ranges of equal bytes.

    Draws about 16 keys a range, each row with a chance in proportion to its size.
    """
    chance = F.expr("shiftrightunsigned(xxhash64(doc_id, 7), 11) / double(9007199254740992)")
    drawn = rows.where(chance < F.col("size") * (16 * ranges / total)).select("key").toPandas()["key"]
    keys = np.sort(drawn.to_numpy(np.int64))
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else keys


def _unit_of(splitters: np.ndarray, large: np.ndarray, first: np.ndarray, parts: np.ndarray):
    """The unit of a row: a range of keys (from 0), or a part of a large group (below 0)."""

    @F.pandas_udf("long")
    def unit(key: pd.Series, doc: pd.Series) -> pd.Series:
        k, out = key.to_numpy(), np.searchsorted(splitters, key.to_numpy(), side="right")
        if len(large):
            at = np.minimum(np.searchsorted(large, k), len(large) - 1)
            out = np.where(large[at] == k, -1 - first[at] - doc.to_numpy() % parts[at], out)
        return pd.Series(out)

    return unit("key", F.expr("shiftrightunsigned(xxhash64(doc_id), 1)"))


def _place(sizes: dict[int, int], large: list[tuple[int, int]], ranges: int, shards: int) -> dict[int, int]:
    """The shard of each unit.  ``large``: the first unit and number of units of each large group."""
    share = sum(sizes.values()) / shards
    loads, shard = [(0, s) for s in range(shards)], {}
    groups = [[-1 - a - i for i in range(n)] for a, n in large]
    weigh = lambda units: sum(sizes.get(u, 0) for u in units)
    waiting = [(-weigh(g), i, g) for i, g in enumerate(groups)]
    heapq.heapify(waiting)
    while waiting:  # the largest first, into the emptiest shard; what is too large for that is taken apart
        size, i, units = heapq.heappop(waiting)
        load, s = loads[0]
        if len(units) > 1 and load - size > share:
            for u in units:
                heapq.heappush(waiting, (-weigh([u]), i, [u]))
            continue
        heapq.heapreplace(loads, (load - size, s))
        shard.update(dict.fromkeys(units, s))
    room = np.cumsum([max(0, share - load) for load, _ in sorted(loads, key=lambda x: x[1])])
    before = 0
    room = room * (sum(sizes.get(u, 0) for u in range(ranges)) / room[-1]) if room[-1] else room
    for u in range(ranges):  # neighbouring ranges fill what is left of one shard after the other
        shard[u] = min(shards - 1, int(np.searchsorted(room, before + sizes.get(u, 0) / 2)))
        before += sizes.get(u, 0)
    return shard


def shard_by_bytes(docs: DataFrame, shards: int = 24, cuts: int = 100, unit_rows: int = 250_000) -> DataFrame:
    """Every document with its shard (0 to ``shards`` - 1) and its slot there, without gaps from 0.

    A document's size is the UTF-8 length of its text (null: none) plus 8 bytes.  Shards get nearly
    equal sums of sizes, and equal texts share a shard unless they fill more than one.

    Keys are hashes of texts.  Groups of equal texts above 1/``cuts`` of a shard (at most
    ``shards * cuts`` of them) are placed one by one, taken apart where they are too large.  The
    others are split into ranges at sampled keys; ranges that turn out overfull are divided
    again.  The driver sees only sizes of such units, of at most ``unit_rows`` rows each on average.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    if not count:
        return docs.sparkSession.createDataFrame([], _SCHEMA)
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = groups.where(F.col("bytes") > total / shards / cuts).orderBy("key").toPandas()
    share = total / shards
    parts = np.maximum(np.minimum(large["n"], np.where(large["bytes"] > share / 2, np.ceil(large["bytes"] * cuts / share), 1)),
                       np.ceil(large["n"] / unit_rows)).astype(np.int64).to_numpy()
    first = np.cumsum(parts) - parts
    ranges = max(shards * cuts, math.ceil(count / unit_rows))
    splitters = _splitters(rows, total, ranges)
    while True:
        unit = _unit_of(splitters, large["key"].to_numpy(np.int64), first, parts)
        dealt = rows.withColumn("unit", unit)
        sizes = dealt.groupBy("unit").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).toPandas()
        over = sizes["unit"][(sizes["unit"] >= 0) & (sizes["bytes"] > 4 * total / ranges) & (sizes["n"] > 1)].to_numpy()
        edges = [-(2**63), *splitters.tolist(), 2**63 - 1]
        more = [edges[u] + (edges[u + 1] - edges[u]) * i // 8 for u in over for i in range(1, 8)]
        finer = np.unique(np.r_[splitters, np.array(more, np.int64)])
        if len(finer) == len(splitters):
            break
        splitters = finer
    at = dict(zip(sizes["unit"].tolist(), sizes["bytes"].tolist()))
    shard = _place(at, list(zip(first.tolist(), parts.tolist())), len(splitters) + 1, shards)
    sizes["shard"] = sizes["unit"].map(shard)
    sizes["before"] = sizes.groupby("shard")["n"].cumsum() - sizes["n"]
    units = docs.sparkSession.createDataFrame(sizes[["unit", "shard", "before"]], "unit long, shard int, before long")
    place = F.row_number().over(Window.partitionBy("unit").orderBy("key", "doc_id"))
    return (dealt.withColumn("place", place).join(units, "unit")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
