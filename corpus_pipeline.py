"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which ``run``
writes as Parquet to the checkpoint folder and reads again for the next stage. All
but the last stage return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm import line_labels, mixing, packing, secret_scan, simhash_dedup
from ledgerstream.llm.jobs import tokenizer_path
from ledgerstream.session import checkpoint_root
from ledgerstream.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return line_labels.keep_good(docs, line_labels.learn_field(docs, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    return simhash_dedup.drop_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.learn_network(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 4,096 token ids, with the documents' places in them."""
    return packing.sequences(packing.pack_documents(docs, tokenizer_path()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
