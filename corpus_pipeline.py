"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir) and returns
documents with the columns it was given; the last returns the pieces of the packed
sequences. Every stage's result is written to the cluster's shared folder, so a
lost executor costs its own tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.llm import mixing, packing, pii, quality, simhash
from aerolog.llm.store import settle, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that are too short, repeat themselves or look like junk."""
    measured = settle(quality.measure(docs), "text-counts")
    return quality.keep_good(docs, quality.fit_rules(measured, table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id."""
    return simhash.first_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data replaced by its kind."""
    return pii.redact_documents(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without toxic documents, and with poor ones up to their weight; clean ones stay."""
    labelled = mixing.label_domains(table(spark, tables_dir, "labels"))
    return mixing.apply_mix(docs, mixing.mix(docs, labelled, at_most=("poor",)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids in pieces, placed in sequences of 1,024 tokens."""
    return packing.pack(packing.cut(docs, packing.default_ranks()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("domain mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
