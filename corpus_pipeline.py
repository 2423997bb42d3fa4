"""Prepares a text corpus for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents that hold benchmark
items go, secrets are masked, and what is left is encoded. Each stage is written and read again before
the next one starts, so a lost executor never costs more than one stage. Null texts count as empty, an empty table
passes through, and extra columns stay until the documents are encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.llm import byte_bpe, decontamination, secrets, simhash, toxicity
from tidyfeed.session import drop_stage, last_stage_kept, stage
from tidyfeed.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxic threshold. Null and empty texts stay."""
    model = toxicity.corpus_model(spark, sf_dir)
    return docs.filter(toxicity.toxicity(model) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Rows are told apart by a number of their own, so ids may be missing or repeated."""
    row = "_row" + "_" * sum(name.lower().startswith("_row") for name in docs.columns)
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    surplus = simhash.near_duplicates(rows, key=row).filter(F.col(row) != F.col("component_id")).select(row)
    return rows.join(stage(surplus, "surplus"), row, "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark and ``n_chars`` counted anew."""
    found = secrets.find_secrets(docs, into="_secrets")
    masked = secrets.redact(found, spans="_secrets")
    changed = F.when(F.size("_secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document; ids are packed little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs.select("doc_id", "text"), ranks).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of corpus tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        before = docs
        with last_stage_kept():
            docs = stage(apply(spark, docs, sf_dir), name)
        drop_stage(before)
    return docs
