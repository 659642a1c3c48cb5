"""From raw documents to packed training sequences.

    run(spark, folder)    # folder holds documents.parquet

Each stage gets all that the one before kept, as a written table. All but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.config import materialize
from shoplake.llm.mixing import mix_documents
from shoplake.llm.packing import pack_texts
from shoplake.llm.quality import keep_good
from shoplake.llm.secrets import redact_secrets
from shoplake.llm.simhash import drop_near_duplicates


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: three-word shingles, at most 2 differing bits."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def scan_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials; every document stays."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target weights. Copies share their doc_id."""
    return mix_documents(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and give each piece, with its token ids, its place in a sequence of 1024 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("near duplicates", remove_near_duplicates),
    ("secret scan", scan_secrets),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
