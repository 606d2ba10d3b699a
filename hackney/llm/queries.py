"""The operators of this package over the tables of one folder.

Each function takes a session and a folder with ``documents.parquet`` and,
where named, ``benchmark.parquet``, and covers their whole texts and all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm import (
    decontaminate,
    language_model,
    line_dedup,
    line_rules,
    mixing,
    ngram_join,
    packing,
    passages,
    secrets,
    sequence_files,
    token_counts,
)
from hackney.session import fresh_dir

#: What the training mix evens out.
MIX_COLUMNS = ["source", "lang", "topic"]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return ngram_join.ngram_components(_documents(spark, folder), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document holds as well."""
    return passages.repeated_passages(_documents(spark, folder))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it is kept."""
    judged = line_rules.judge_lines(_documents(spark, folder))
    return judged.select("doc_id", "judged.*").drop("clean_text")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer("piece_bpe_32k.model"))


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every text."""
    docs = _documents(spark, folder)
    ratio = secrets.train_ratio(secrets.labelled_strings(docs))
    return secrets.find_secrets(docs, ratio)


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text, learnt from nine tenths of the documents."""
    docs = _documents(spark, folder)
    model = language_model.train(docs.where(~language_model.held_out()))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", language_model.held_out().alias("held_out"), *scored.columns[1:])


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as files of equal-length token sequences, read back per document."""
    target = fresh_dir(spark, "token-sequences")
    files = sequence_files.write_sequences(_documents(spark, folder), tokenizer("byte_bpe_50k.json"), target)
    return sequence_files.read_documents(spark, target, files)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier line repeats, but for a word."""
    return line_dedup.duplicate_lines(_documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontaminate.contained_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling probability of every document for the mix, and the draw."""
    return mixing.even_mix(_documents(spark, folder), MIX_COLUMNS).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of a document lies in sequences of 4,096 tokens that all have the corpus's mix of sources."""
    pieces = packing.pack(_documents(spark, folder), tokenizer("word_bpe_49k.json"))
    place = ("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
    return pieces.select(*place)
