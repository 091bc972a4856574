"""From raw documents to packed training sequences, one stage after another.

Every stage takes ``(spark, docs, location)`` and works on all that the stage before it
kept.  ``location`` holds the tables a stage needs besides, such as the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import decontaminate, language, packing, secrets, simhash
from campusflow.llm.common import stored, table
from campusflow.llm.tokens import tokenizer_file


def keep_identified_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose language is clear; mixed texts and those without letters go."""
    language_of = language.language_of(language.learn_from_training_part(docs))
    return docs.filter(language_of(F.col("text"))["accepted"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group.

    Rows are told apart by id and text together, so different texts under one id are
    different documents.  Rows without an id take part and come after all others.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("print"))
    rows = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(rows.select("_row", "text"), id_col="_row")
    repeated = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(repeated, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.

    Every row is searched under a key made of its id and text, whether it has an id or not.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = decontaminate.find_leaks(rows, table(spark, location, "benchmark"), id_col="_row")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with every secret replaced by a mark and ``n_chars``, if there is one, counted anew.

    Other columns are kept as they are, whatever their names.
    """
    samples = secrets.labelled_tokens(docs, id_col="doc_id", text_col="text")
    row = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    found = secrets.find_secrets(row, secrets.learn_randomness(samples), keep=["text", "_row"])
    clean = found.select("_row", secrets.masked(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(
        *[new.get(c, F.col("_row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents under ``location``, each written before the next one starts."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), f"corpus-{name}")
    return docs
