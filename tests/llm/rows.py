"""Small tables of texts for the tests of the corpus jobs; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, windows string"


def table(spark: SparkSession, texts: dict[int, str | None], langs: dict[int, str] | None = None) -> DataFrame:
    """Documents with these texts, plus columns whose names the jobs use themselves."""
    rows = [(i, t, (langs or {}).get(i), f"s{i % 3}" if i % 5 else None, None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 500) -> list[str]:
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(words)]


def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, very short and very long texts, ties, other scripts, repeated rows of words."""
    long = " ".join(prose(1, 30_000))
    return {3: None, 4: "", 5: " \t\n", 6: "a", 7: "a", 8: "Ångström ß 𝄞 ▁x  y\r\n", 9: long, 10: long + " end",
            11: "same " * 400, 12: "same " * 300, 20: "A b\x00c\n\nd", 21: "one\n\n\ntwo\n", -5: "a"}
