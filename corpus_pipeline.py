"""Prepare a training corpus: filter, clean, deduplicate, mix and tokenize the documents.

Every stage is a function of (spark, docs, tables_dir). ``run`` applies them in order to the table
``documents``; each stage's result is written to the cluster's shared folder and reread by the next,
so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.chosen_path_join import near_duplicates
from bourse.llm.line_templates import drop_recurring_lines
from bourse.llm.queries import KEEP_SCORE, token_digests
from bourse.llm.saving import saved
from bourse.llm.subword_classifier import fit, quality_score
from bourse.llm.temperature_mixing import mix
from bourse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_score(model, "text") >= KEEP_SCORE)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out that recur across documents."""
    return drop_recurring_lines(docs).drop("dropped_lines")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    repeated = near_duplicates(docs, count=False).where("class_id <> doc_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, so that sources weigh more evenly.

    Rows that repeat a ``doc_id`` are all used as often as it is; rows without one, and
    those of sources without any words, are used once.
    """
    last = mix(docs).groupBy("doc_id").agg(F.max("pass").alias("__last"))
    passes = F.sequence(F.lit(0), F.coalesce("__last", F.lit(0)))
    return docs.join(last, "doc_id", "left").withColumn("__pass", F.explode(passes)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document of the mixture and decode it again; see ``token_digests``."""
    return token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
