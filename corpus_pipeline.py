"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Its result is written as
Parquet to the shared scratch folder and read again, so a later failure repeats no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.llm.common import only_kept, saved
from geotally.llm.exact_copies import exact_copies
from geotally.llm.mixing import mixed_documents
from geotally.llm.near_texts import near_texts
from geotally.llm.packing import pack_documents
from geotally.llm.quality import fit_quality, good_documents
from geotally.llm.queries import read_table, word_tokenizer


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return only_kept(docs, exact_copies(docs), "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return only_kept(docs, near_texts(docs), "doc_id")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the mix into sequences of at most 4096."""
    return pack_documents(docs, word_tokenizer(), capacity=4096)


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
