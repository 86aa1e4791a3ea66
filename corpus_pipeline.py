"""From raw documents to training tokens.

Each stage works on all that the one before has kept.  It is written as Parquet under the shared
checkpoint folder, so a stage that fails is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.llm.exact import duplicate_groups
from clientele.llm.language import identify
from clientele.llm.mixture import mix_sources
from clientele.llm.pieces import encode_documents
from clientele.llm.queries import documents, model_file
from clientele.llm.simhash import near_duplicates
from clientele.runtime import staged

#: A text belongs to a language if its windows give it at least this probability on average.
SURE = 0.5


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, and those that no language fits."""
    fits = identify(docs).where(f"lang_pred != 'und' AND score >= {SURE}")
    return docs.join(fits, "doc_id", "left_semi")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return docs.join(duplicate_groups(docs).where("kept"), "doc_id", "left_semi")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are at most 3 bits apart."""
    return docs.join(near_duplicates(docs, shingle=3, distance=3).where("doc_id = component_id"), "doc_id", "left_semi")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics get their target weights."""
    return docs.join(mix_sources(docs).where("drawn"), "doc_id", "left_semi")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs, model_file(), keep=("doc_id", "lang", "source")).drop("decoded")


STAGES = [
    ("language", in_a_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixture", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
