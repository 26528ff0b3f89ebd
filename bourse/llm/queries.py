"""Each operator applied to its whole table: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.chosen_path_join import near_duplicates
from bourse.llm.external_shuffle import row_size, shard_of, shuffle_into_shards
from bourse.llm.importance_resampling import resample
from bourse.llm.lattice_neighbours import near_vectors
from bourse.llm.line_templates import drop_recurring_lines
from bourse.llm.multi_index import hard_negatives
from bourse.llm.piece_tokenizer import read_model, round_trip
from bourse.llm.subword_classifier import fit, quality_score
from bourse.llm.temperature_mixing import mix
from bourse.llm.text_density import extract_main_text
from bourse.llm.text_scoring import score_texts
from bourse.llm.vantage_search import nearest
from bourse.sources.tables import read_table

SHARDS, SHARD_SEED = 40, 5
KEEP_SCORE = 0.3


def tokenizer_model() -> bytes:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document: doc_id, class_id, n_links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    return token_digests(read_table(spark, tables_dir, "documents"))


def token_digests(documents: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (decimal, joined by commas) and of the decoded text."""
    coded = documents.select("doc_id", round_trip("text", tokenizer_model()).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the shuffled shards, and its shard if there were one more."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = shuffle_into_shards(documents, SHARDS, seed=SHARD_SEED)
    return placed.select("doc_id", row_size().alias("size"), _crc32("text").alias("text_crc32"), F.lit("key").alias("law"),
                         "shard", "slot", shard_of("doc_id", SHARDS + 1, SHARD_SEED).alias("grown_shard"))


def _crc32(text: Column | str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).cast("long")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose recurring lines are dropped, with the number of dropped lines."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id, kept."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def temperature_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as mixed by source: doc_id, source, tokens, weight, pass, at."""
    return mix(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    return scored(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores from a model trained without the held-out fifth of the labels."""
    held_out = _crc32_of_id() % 5 == 0
    model = fit(documents, labels.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def _crc32_of_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark: doc_id, n_features, weight, score, rank."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector: anchor_id, positive_id, rank, negative_id and both scores.

    Vectors are compared in steps of 1/256. Every seventh one counts with the next label, so that the labels
    that the vectors lie near to aren't the only ones.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (read_table(spark, tables_dir, "embeddings").where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
               .select(F.col("vec_id").alias("id"), label.alias("label"), F.transform(x, lambda v: F.floor(v * 256)).alias("vector")))
    return hard_negatives(vectors, vectors.where("id % 100 = 0"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is: held_out, token counts, base_score and score; see ``score_texts``.

    A seventh of the documents is held out from learning.
    """
    held_out = _crc32_of_id() % 7 == 2
    found = score_texts(read_table(spark, tables_dir, "documents"), ~held_out,
                        read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    return found.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
