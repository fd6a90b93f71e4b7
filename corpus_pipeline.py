"""From raw documents to packed training windows, in four stages.

Every stage takes the documents that the one before kept, and its decisions take
effect: toxic documents go, one document of each near-duplicate group stays,
documents are repeated until the languages have their target shares, and what
results is packed. Stages are written as Parquet on shared storage, so each can
be inspected and a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.jobs import LANGUAGE_WEIGHTS, tokenizer_file
from ledgerlake.llm.mixing import document_rates, with_present_shares
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.storage import stored
from ledgerlake.llm.toxicity import toxicity_scores
from ledgerlake.session import read_table

# Documents that share this much of their shingles, in per cent, are near duplicates in the corpus.
NEAR_PERCENT = 80
COPY = "copy of the document"  # unlike any column name


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among those rejected; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic; texts without words and rows without an id are judged like others."""
    return _without(docs, toxicity_scores(docs, read_table(spark, tables_dir, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group: the one with the smallest id.

    Of rows that share an id, one stays. Texts without words and rows without an id have no duplicates.
    """
    kept = _without(docs, near_duplicates(docs, NEAR_PERCENT).where("not kept"))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its rate asks for, at least once; languages without a weight keep their share."""
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rates = document_rates(docs, labelled, with_present_shares(labelled, LANGUAGE_WEIGHTS))
    copies = rates.where("copies <> 1").groupBy("doc_id").agg(F.max("copies").alias("copies")).alias("rates")
    times = F.greatest(F.col("rates.copies"), F.lit(1))  # also where there is no rate
    mixed = docs.alias("docs").join(copies, F.col("docs.doc_id") == F.col("rates.doc_id"), "left")
    return mixed.select("docs.*", F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias(COPY)).drop(COPY)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in their windows; a null text is an empty one, and every row is packed for itself."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
