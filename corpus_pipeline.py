"""Turns raw documents into token ids for training, in stages that each read what the previous one wrote.

    from corpus_pipeline import run
    tokens = run(spark, "s3://lake/corpus/2026-12")   # the folder that holds documents.parquet

Every stage but the last returns the columns of `documents`, whatever they are called. What a stage rejects
is gone for the stages after it. Outputs go to the folder named by `spark.checkpoint.dir`.

Null texts and texts without letters go in the first stage. Of near duplicates, and of repeated rows, the one
with the smallest id stays; among equal or missing ids rows are told apart by their contents. An empty table
gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi.llm import bpe, decontamination, language, near_duplicates, substring_dedup
from pricekpi.llm.queries import byte_bpe_path
from pricekpi.llm.tables import counted_broadcast, stored


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of its own for each row, and the key's column, which no other column is named like.

    Keys are in the order of ids: the id itself, or a number if ids repeat or are missing.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("doc_id is null or n > 1").isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.xxhash64(*docs.columns))
    # Stored, as the numbers depend on how rows are dealt to tasks.
    return stored(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered-documents"), key


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text in any language; without labels to learn from, those without letters."""
    model = language.MixtureModel(language.language_profiles(docs))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(model)("text").getField("lang_pred") != language.UNDETERMINED)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    keyed, key = _keyed(docs)
    dropped = near_duplicates.near_duplicates(keyed, key).where("not kept").select(key)
    return keyed.join(counted_broadcast(stored(dropped, "near-duplicates")), key, "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out long passages of earlier documents; documents of which nothing is left go.

    The rest of a text keeps its line breaks and indentation.
    """
    left = substring_dedup.remove_repeats(*_keyed(docs), layout=True).where("left.n_removed < left.n_words or left.n_removed = 0")
    text = F.when(F.col("left.n_removed") > 0, F.col("left.kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold questions of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed, key = _keyed(docs)
    leaks = decontamination.find_leaks(keyed, benchmark, key).select(key).distinct()
    return keyed.join(counted_broadcast(stored(leaks, "leaks")), key, "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts: doc_id, n_tokens and ids as packed little-endian unsigned 32-bit integers."""
    return bpe.encode_texts(docs, byte_bpe_path())


STAGES = [
    ("language identification", identified_languages),
    ("near-duplicate removal", one_of_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_leaks),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last one's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
