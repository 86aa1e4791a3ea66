from pathlib import Path

from pyspark.sql import functions as F

from clientele.llm import licences as licences_module
from clientele.llm.licences import licences
from tests.llm.rows import odd_texts, prose, table


def test_notices_and_nearest_folders(spark):
    files = {
        100: ("a/LICENSE", "Released under the MIT License."), 101: ("a/b/c/x.py", "print()"),
        102: ("a/b/LICENSE.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"), 103: ("a/y.py", "no notice"),
        104: ("a/b/c/z.py", "code\n# This work is licensed under the GNU General Public License, version 3."),
        105: ("ab/x.py", None), 106: (None, "text"), 107: ("top.py", ""), 108: ("q/r.py", "Licensed under CC BY-NC 4.0."),
        109: ("q/s.py", "My license to drive was lost on a long road in the rain somewhere")}
    docs = table(spark, odd_texts() | {i: t for i, (_, t) in files.items()})
    paths = spark.createDataFrame([(i, p) for i, (p, _) in files.items()], "doc_id long, path string")
    rows = {r.doc_id: r for r in licences(docs.join(F.broadcast(paths), "doc_id", "left")).collect()}
    assert set(rows) == set(files) | set(odd_texts())
    assert {i: (r.licence, r.inherited_from) for i, r in rows.items() if r.licence} == {
        100: ("MIT", None), 101: ("Apache-2.0", "a/b"), 102: ("Apache-2.0", None), 103: ("MIT", "a"),
        104: ("GPL-3.0", None), 108: ("CC-BY-NC-4.0", None)}
    assert not licences(table(spark, {}).withColumn("path", F.lit("a/b"))).collect()


def test_headers_and_licence_files_are_compared_as_a_whole(spark):
    text = {f.name.removesuffix(".txt"): f.read_text() for f in (Path(licences_module.__file__).parent / "licence_texts").iterdir()}
    header = lambda name, mark: "".join(f"{mark} {line}\n" for line in text[f"{name}.header"].splitlines())
    # The names and programs are made up for the test.
    files = {
        1: ("a/x.py", "#!/bin/sh\n# frob - moves files\n# Copyright (C) 2020 Jane Doe\n" + header("GPL-3.0", "#") + "x = 1\n"),
        2: ("a/y.c", "/*\n * Copyright 2020 Jane Doe\n" + header("GPL-2.0", " *") + " */\nint x;\n"),
        3: ("b/COPYING", text["GPL-2.0"]), 4: ("b/c/z.py", "print()"),
        5: ("d/LICENSE", "Copyright (c) 2021 Jane Doe\n\n" + text["BSD-3-Clause"]), 6: ("d/z.py", "# Prints nothing.\nprint()"),
        9: ("f/LICENSE", "Copyright 2021 Jane Doe " + text["MIT"].replace("\n", " ")),
        7: ("e/LICENSE", " ".join(prose(1, 500))), 8: ("e/z.py", "# SPDX-License-Identifier: MIT\nprint()")}
    docs = spark.createDataFrame([(i, *f) for i, f in files.items()], "doc_id long, path string, text string")
    assert {r.doc_id: (r.licence, r.inherited_from) for r in licences(docs).collect()} == {
        1: ("GPL-3.0", None), 2: ("GPL-2.0", None), 3: ("GPL-2.0", None), 4: ("GPL-2.0", "b"),
        5: ("BSD-3-Clause", None), 6: ("BSD-3-Clause", "d"), 7: (None, None), 8: ("MIT", None), 9: ("MIT", None)}
