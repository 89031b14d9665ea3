"""The operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables (``documents``,
``labels``, ``embeddings`` or ``pages``, each ``<table>.parquet``) and returns a
row for every input row or, for phrases, a report on the whole table. The tokenizer is the public word BPE in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm import (
    co_training, line_labels, mixing, packing, personal_data, phrases, secret_scan, simhash_dedup, token_counts,
    url_filter, vector_dedup, warc)
from ledgerstream.llm.columns import landed
from ledgerstream.session import checkpoint_root
from ledgerstream.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4,096 tokens."""
    pieces = with_checksums(packing.token_pieces(_table(spark, data_dir, "documents"), tokenizer_path()))
    return packing.pack(landed(pieces)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Token pieces with the CRC-32 of their ids, as 32-bit little-endian integers, in place of the ids."""
    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        flat, ends = ids.flatten().to_numpy().astype("<i4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
        return pa.array([zlib.crc32(flat[a:b]) for a, b in pairwise(ends)], pa.int64())

    return pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, and whether its lines are content enough to keep it."""
    docs = _table(spark, data_dir, "documents")
    return line_labels.judge_documents(docs, line_labels.learn_field(docs, _table(spark, data_dir, "labels")))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links and component at a cosine of 0.95; the first of a component is kept."""
    found = vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal, and its group of near copies."""
    found = simhash_dedup.near_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = _table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.learn_network(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives in the checkpoint folder and read back."""
    path = f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_pages(_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(spark, path)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.scan_personal_data(_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 1, 2, 3 takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by its text, by its page's metadata and by both."""
    docs = _table(spark, data_dir, "documents")
    return co_training.score_documents(docs, co_training.learn_quality(docs, _table(spark, data_dir, "labels")))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases that exceed chance most."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2,048 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_path())
