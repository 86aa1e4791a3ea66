"""The corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import collocations, exact, language, merges, merkle, mixture, pieces, repeats, scoring, sharding, simhash

EXACT_DUPLICATES_SQL = (Path(__file__).parent / "exact_duplicates.sql").read_text()


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat a passage of 50 words of an earlier one, and what is left."""
    found = repeats.remove_repeats(documents(spark, sf_dir), length=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "repeats")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, sf_dir), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the copy of its text that is kept."""
    return exact.duplicate_groups(documents(spark, sf_dir))


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return sharding.shard_by_bytes(documents(spark, sf_dir), shards=24)


def merkle_edit_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return merkle.edit_study(documents(spark, sf_dir))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a network trained on two thirds of them."""
    return language.identify(documents(spark, sf_dir))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to train on, so that no source, language or topic outweighs the others."""
    return mixture.mix_sources(documents(spark, sf_dir))


def model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    docs = documents(spark, sf_dir)
    found = pieces.encode_documents(docs, model_file())
    return found.select("doc_id", "n_pieces", "pieces", F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is to a language model, next to plain word counts."""
    return scoring.score_documents(documents(spark, sf_dir))


def phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of two and three words that each language uses most tellingly."""
    return collocations.collocations(documents(spark, sf_dir), least=10, covered=50, first=2000)


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The byte-pair tokens of every document, and what they decode to."""
    found = merges.encode_documents(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
