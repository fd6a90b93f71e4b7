"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``.

Tokenizer files are read from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names; every worker must see that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.mixing import document_rates
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.neighbours import nearest_neighbours
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.shingle_join import similarity_join
from ledgerlake.llm.text_search import similar_texts
from ledgerlake.llm.token_counts import token_counts
from ledgerlake.llm.token_files import encode_documents
from ledgerlake.llm.toxicity import toxicity_scores
from ledgerlake.llm.web_archives import archive_pages
from ledgerlake.session import read_table

# Share of the tokens that each language should have in the mix.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def tokenizer_file(name: str = "byte_bpe_50k.json", tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def archive_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of every page, read back from the WARC files that hold all pages."""
    return archive_pages(read_table(spark, tables_dir, "pages")).drop("payload")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def mix_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should occur for the languages to have their target shares."""
    docs = read_table(spark, tables_dir, "documents")
    return document_rates(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the token-id files."""
    docs = encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every twentieth document."""
    return similar_texts(read_table(spark, tables_dir, "documents"), "doc_id % 20 = 0")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def pack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in windows of 1024 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group that each document belongs to by shared shingles, without missing a link."""
    return similarity_join(read_table(spark, tables_dir, "documents"))
