"""Prepare a corpus for training: filter toxic texts, near duplicates and benchmark leaks, mask
personal data, and pack what remains into sequences.

Each stage takes the session, the documents that its predecessor left, and the folder with the
tables ``labels`` and ``benchmark``. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.decontamination import verbatim_matches
from carteira.llm.labels import held_out
from carteira.llm.near_duplicates import SketchPlan, drop_near_duplicates
from carteira.llm.packing import packed_sequences
from carteira.llm.personal_data import mask_personal_data
from carteira.llm.toxicity import fit_lexicon, score_toxicity
from carteira.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon scores as toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    weights, cut = fit_lexicon(docs, labels)
    return docs.where(score_toxicity(docs["text"], weights, cut) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words overlap by 80%."""
    return drop_near_duplicates(docs, percent=80, plan=SketchPlan(shingle=5))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return verbatim_matches(docs, benchmark).where(F.col("n_hit") == 0).select("row.*")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and credentials."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them into sequences of 4096.

    A sequence is the ``ids`` of its pieces, put together in the order of ``offset``.
    """
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
