"""The corpus operators over whole tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricekpi.llm import (
    bpe,
    decontamination,
    fill_in_middle,
    language,
    licenses,
    near_duplicates,
    quality,
    sharding,
    substring_dedup,
    vector_codes,
    vector_search,
)
from pricekpi.llm.tables import counted_broadcast


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_bpe_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document; returns its token count and digests of ids and decoded text."""
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), byte_bpe_path())
    decoded = bpe.decode_ids(encoded, byte_bpe_path())
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's main language, learned from the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.MixtureModel(language.language_profiles(docs.where(~held_out())))
    found = docs.select("doc_id", language.language_of(model)("text").alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), "found.*")


def words_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words that no earlier document repeats in a long passage, as counts and a digest."""
    left = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.encode("left.kept_text", "UTF-8"), 256).alias("kept_sha256")
    return left.select("row.doc_id", "left.n_words", "left.n_removed", digest)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, word for word or with other names, numbers and units."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts every document into one of 16 shards, and says where it would be with a 17th."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    tree = sharding.even_tree(16)
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
    )
    grown = sharding.shard_of(F.col("doc_id"), [*tree, sharding.Shard("region2", "rack4", 16)])
    return sharding.with_slots(rows, "doc_id").withColumn("grown_shard", grown)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document states."""
    return licenses.find_licences(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good and toxic; good documents that are not toxic are kept.

    A document's source is its host, and its language is the section of the site.
    """
    scored = quality.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))


def _scaled_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with whole, finite vectors, each component as the integer below 256 times its value."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return _table(spark, tables_dir, "embeddings").where(finite).select("vec_id", "label", scaled.alias("vector"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _scaled_embeddings(spark, tables_dir)
    best = vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5, "vec_id", "vector")
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's code of 16 codebook entries, its error, and the error of all vectors with its label."""
    codes, book = vector_codes.compressed(_scaled_embeddings(spark, tables_dir), "vec_id", "vector", ("label",))
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("row.label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(counted_broadcast(errors), F.col("row.label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def texts_with_middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rearranged for learning to fill in its middle, as counts and digests of the new and restored text."""
    found = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "row.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(text, "UTF-8"), 256).alias("restored_sha256"),
    )
