"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from geotally.llm import archives, chats, exact_copies, languages, mixing, near_texts, near_vectors, packing, quality, repeats, token_shards
from geotally.llm.common import fresh_path
from geotally.session import share_package
from geotally.sources import tables


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return tables.read_table(spark, tables_dir, name)


def word_tokenizer() -> str:
    """The tokenizer with 49,408 word pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations that begin no longer one, rendered as training text."""
    return chats.render_conversations(read_table(spark, tables_dir, "conversations"))


def held_out(doc_id):
    """Every third document, by checksum, is kept for testing the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.score_quality(documents, quality.fit_quality(documents, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents written to indexed shards, then looked up by document."""
    documents = read_table(spark, tables_dir, "documents")
    folder = fresh_path(spark, "token-shards")
    token_shards.write_token_shards(documents, folder, word_tokenizer())
    records = token_shards.read_token_shards(spark, folder, documents.select("doc_id"))
    return records.select(F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 ids."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(), capacity=4096)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document when sources weigh 1, 2, 3 in turn."""
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives, converted to a member per record and read back."""
    whole, split = fresh_path(spark, "warc"), fresh_path(spark, "warc-members")
    written = archives.write_archives(read_table(spark, tables_dir, "pages"), whole)
    return archives.read_archives(archives.split_members(written, whole, split), split).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the equal one with the largest identifier, which stays."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 0.8 similar."""
    return near_texts.near_texts(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.93."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    documents = read_table(spark, tables_dir, "documents")
    tested = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = languages.text_languages(documents, languages.fit_languages(documents.where(~tested)))
    return found.select("doc_id", tested.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
