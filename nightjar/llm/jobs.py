"""The corpus operations applied to a folder of tables: one function of (spark, folder) per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.chat import chat_transcripts
from nightjar.llm.disclosure import KINDS, find_personal_data
from nightjar.llm.hard_negatives import hard_negatives
from nightjar.llm.lines import drop_repeated_lines
from nightjar.llm.manifest import prove_records, record_digest
from nightjar.llm.mixing import cyclic_weights, mix_sources
from nightjar.llm.near_vectors import near_vectors
from nightjar.llm.packing import pack_documents
from nightjar.llm.passages import repeated_passages
from nightjar.llm.quality import score_quality
from nightjar.llm.shingle_join import near_texts
from nightjar.llm.toxicity import score_toxicity
from nightjar.llm.vector_search import top_products

#: Weights of the sources in the mix, in turn.
SOURCE_WEIGHTS = (3, 1, 2)
#: A score from here on predicts the label 1.
PREDICTED = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A number from 0 that assigns each document to one of ``folds`` parts (NULL: -1)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: near-duplicate links within its label, its component and whether it is kept."""
    return near_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words a mix of all sources takes, repetitions included."""
    docs = _table(spark, folder, "documents")
    mixed = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2)
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), length=2048, end_id=0, payload="ids_crc32")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by kind, with the words that disclose it."""
    found = find_personal_data(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def chat_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered transcripts of the conversations that are no prefix of another."""
    return chat_transcripts(_table(spark, folder, "conversations"))


def _scores(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability of good quality; a fifth of the labels is held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = _table(spark, folder, "labels").where(~held_out)
    return _scores(score_quality(_table(spark, folder, "documents"), labels), held_out)


def toxicity_scores(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Per document: the probability of toxicity; a quarter of the labels is held out."""
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = _table(spark, folder, "labels").where(~held_out)
    return _scores(score_toxicity(_table(spark, folder, "documents") if docs is None else docs, labels), held_out)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its distinct 3-word shingles and its component of near-duplicates."""
    return near_texts(_table(spark, folder, "documents"), words=3, percent=90)


def passages_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document holds too."""
    return repeated_passages(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without the lines that ten documents or more hold, as a digest."""
    left = drop_repeated_lines(_table(spark, folder, "documents"), min_documents=10, keep_first=False)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for the positives of every fiftieth of the labelled ``vectors``."""
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0, F.col("label"))


def checked_manifest(docs: DataFrame, found_text: str) -> DataFrame:
    """Proofs of all documents, checked against the text in column ``found_text``, as hexadecimal text."""

    def digest(text: str) -> Column:
        return record_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))

    proved = prove_records(docs, digest("text"), digest(found_text))

    def shown(name: str) -> Column:
        return F.lower(F.hex(name)).alias(name)

    return proved.select(
        "doc_id", shown("leaf"), shown("subroot"), shown("root"),
        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), shown("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
