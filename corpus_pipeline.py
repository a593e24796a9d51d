"""A corpus prepared for training, from raw documents to packed sequences.

The stages run in the order of ``STAGES``.  Each takes (spark, docs, folder) and returns a
table; it is written as Parquet and read again before the next stage starts, so a
stage that fails can run again from its predecessor's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.disclosure import find_personal_data, masked_documents
from nightjar.llm.jobs import SOURCE_WEIGHTS, toxicity_scores
from nightjar.llm.mixing import cyclic_weights, mix_sources, mixed_documents
from nightjar.llm.packing import pack_documents
from nightjar.llm.shingle_join import near_texts
from nightjar.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; those without an id stay.

    Of documents that share an id, all go if one is toxic.
    """
    rejected = toxicity_scores(spark, folder, docs).where("predicted = 1").select("doc_id").distinct()
    return docs.join(cut_lineage(rejected), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one stored first.

    Near-duplicates share 80% of their five-word shingles.  Documents without words stay.
    Rows are numbered, so ids may be missing or repeated.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    found = near_texts(numbered.select(F.col(row).alias("doc_id"), "text"), words=5, percent=80)
    copies = cut_lineage(found.where("component_id <> doc_id").select(F.col("doc_id").alias(row)))
    return numbered.join(copies, row, "left_anti").drop(row)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the words that disclose it replaced by their kind."""
    return masked_documents(docs, cut_lineage(find_personal_data(docs)))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the numbers that the weights of their sources call for."""
    return mixed_documents(mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences, and their token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
