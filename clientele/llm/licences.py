"""Licences of files, from their headers and notices and from licence files in the folders above them.

``licence_texts`` holds full texts and standard file headers of licences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.runtime import staged

#: Usual notices of common licences.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\")", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Licensed under the Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_SIGN = re.compile(r"licen[sc]e|permission is hereby|spdx", re.I)
_TERM = re.compile(r"[a-z]+|\d+(?:\.\d+)*")
_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
_HOLDER = re.compile(r"^[^\w\n]*(?:copyright\b|©|\(c\))[^\n]{0,99}\d{4}[^\n]{0,99}$", re.I | re.M)
#: A comment at the head of a file, in blocks or on lines of their own.
_COMMENT = re.compile(r'''\ufeff?(?:#![^\n]*\n)?\s*((?:(?:/\*.*?\*/|<!--.*?-->|""".*?"""|(?://|\#|--|;|%)[^\n]*)\s*)+)''', re.S)


def terms(text: str) -> Counter:
    return Counter(_TERM.findall(text.lower()))


def notices_in(text: str) -> list[str]:
    """The different lines of a text that speak of a licence."""
    lines, end = {}, 0
    while sign := _SIGN.search(text, end):
        start, end = text.rfind("\n", 0, sign.start()) + 1, text.find("\n", sign.end())
        end = len(text) if end < 0 else end
        lines[text[start:end].strip()] = None
    return list(lines)


class Texts:
    """Cosine of TF-IDF vectors of a whole passage and of each full text and header.

    A word weighs the less the more licences have it, so ordinary prose is like none of them.  Lines
    that name the copyright holder don't count.
    """

    def __init__(self):
        files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
        counts = [(f.name.removesuffix(".txt").removesuffix(".header"), terms(f.read_text())) for f in files]
        having = Counter(t for _, c in counts for t in c)
        self.weight = {t: math.log((1 + len(counts)) / n) for t, n in having.items()}
        self.templates = [(name, self._vector(c)) for name, c in counts]

    def _vector(self, counts: Counter) -> dict[str, float]:
        v = {t: (1 + math.log(n)) * self.weight.get(t, 1.0) for t, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in v.values())) or 1.0
        return {t: x / norm for t, x in v.items()}

    def best(self, passage: str) -> tuple[float, str]:
        v = self._vector(terms(_HOLDER.sub("", passage)))
        return max((sum(x * template.get(t, 0.0) for t, x in v.items()), name) for name, template in self.templates)


def _notices(least: float):
    """Lines that speak of a licence; and the licence that a licence file, or else a file's leading comment, is as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Texts()
        for batch in batches:
            found = []
            for i, (text, is_licence) in enumerate(zip(batch["text"].to_pylist(), batch["is_licence"].to_pylist())):
                if not text:
                    continue
                found += [(i, line, None, None) for line in notices_in(text)]
                comment = None if is_licence else _COMMENT.match(text)
                if is_licence or comment:
                    similarity, licence = texts.best(text if is_licence else comment[1])
                    if similarity >= least:
                        found.append((i, None, similarity, licence))
            rows, *columns = zip(*found) if found else [()] * 4
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), *map(
                pa.array, columns, (pa.string(), pa.float64(), pa.string()))], ["doc_id", "notice", "similarity", "licence"])

    return run


class Matcher:
    """Cosine of TF-IDF vectors of a notice and of each template; ``frequency``: notices that have a term."""

    def __init__(self, frequency: dict[str, int], total: int):
        self.weight = {t: math.log((1 + total) / (1 + n)) + 1 for t, n in frequency.items()}
        self.rare = math.log(1 + total) + 1
        self.templates = [(name, self._vector(text)) for name, texts in TEMPLATES.items() for text in texts]

    def _vector(self, text: str) -> dict[str, float]:
        v = {t: n * self.weight.get(t, self.rare) for t, n in terms(text).items()}
        norm = math.sqrt(sum(x * x for x in v.values())) or 1.0
        return {t: x / norm for t, x in v.items()}

    def best(self, notice: str) -> tuple[float, str]:
        v = self._vector(notice)
        return max((sum(x * v.get(t, 0.0) for t, x in template.items()), name) for name, template in self.templates)


def licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """The licence of every file (doc_id, path, text).

    The whole text of a licence file, and the whole leading comment of any other, is compared with full licence texts
    and standard headers; the most similar one counts if the cosine is ``least`` or more (ties: the later name).
    If none is, every line that speaks of a licence is compared with usual notices in the same way.  A file without a notice inherits
    from the nearest folder above it that has a licence file.  Returns doc_id, path, licence, similarity and
    inherited_from (a folder, or null); licence is null if nothing was found or path is missing.
    """
    name = F.regexp_extract("path", "([^/]*)$", 1)
    found = staged(files.select("doc_id", "text", name.rlike(_FILE).alias("is_licence")).mapInArrow(
        _notices(least), "doc_id long, notice string, similarity double, licence string"), "notices")
    notices = found.where("notice IS NOT NULL").select("doc_id", "notice")
    known = sorted({t for texts in TEMPLATES.values() for text in texts for t in terms(text)})
    words = F.array_distinct(F.regexp_extract_all(F.lower("notice"), F.lit(_TERM.pattern), F.lit(0)))
    counted = (notices.select(F.explode(F.array_append(F.array_intersect(words, F.lit(known)), "")).alias("term"))
               .groupBy("term").count().collect())
    frequency = {r["term"]: r["count"] for r in counted}
    matcher = Matcher({t: frequency.get(t, 0) for t in known}, frequency.get("", 0))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = lru_cache(100_000)(matcher.best)
        for batch in batches:
            found = [best(n) for n in batch["notice"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array([s for s, _ in found], pa.float64()),
                                   pa.array([n for _, n in found], pa.string())], ["doc_id", "similarity", "licence"])

    lines = notices.mapInArrow(match, "doc_id long, similarity double, licence string").where(F.col("similarity") >= least)
    own = (found.where("notice IS NULL").select("doc_id", "similarity", "licence", F.lit(True).alias("whole"))
           .unionByName(lines.withColumn("whole", F.lit(False)))
           .groupBy("doc_id").agg(F.max(F.struct("whole", "similarity", "licence")).alias("own")))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    table = staged(files.select("doc_id", "path", folder.alias("folder"), name.rlike(_FILE).alias("is_licence"))
                   .join(own, "doc_id", "left"), "licensed-files")

    given = table.where("is_licence AND own IS NOT NULL").groupBy("folder").agg(F.max("own").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = staged(
        table.where("own IS NULL AND path IS NOT NULL").select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(given.withColumnRenamed("folder", "above"), "above")
        .groupBy("folder").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest")), "nearest-licences")
    inherited = F.col("own").isNull() & F.col("nearest").isNotNull()
    return table.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("own.licence", "nearest.given.licence").alias("licence"),
        F.coalesce("own.similarity", "nearest.given.similarity").alias("similarity"),
        F.when(inherited, F.col("nearest.above")).alias("inherited_from"))
