"""The package's operators applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``labels`` and ``conversations`` as Parquet tables,
and returns the result over all rows of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.llm.chat_format import perspectives
from tablepulse.llm.fertility import quality_rules
from tablepulse.llm.fingerprints import fingerprint_text, fingerprints_with_edits
from tablepulse.llm.jaccard_join import similarity_components
from tablepulse.llm.licenses import license_scan
from tablepulse.llm.neighbours import nearest_neighbours
from tablepulse.llm.packing import pack_documents
from tablepulse.llm.page_text import main_text
from tablepulse.llm.personal_data import RULES, find_personal_data, spans_text
from tablepulse.llm.sentencepiece_ids import pieces_and_text
from tablepulse.llm.toxicity import fit, toxicity_score
from tablepulse.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its number of shingles and the smallest document that near-duplicate links lead to."""
    return similarity_components(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the ids whose labels are kept for measuring a classifier, never for training it."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = fit(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_score(model, documents).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine over all others."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are, or hold as a paragraph or line."""
    return license_scan(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of its half-replaced text, and how alike they stay."""
    rows = fingerprints_with_edits(_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("marks")).alias("fingerprint"),
        fingerprint_text(F.col("edited_marks")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, once with each participant as the assistant."""
    return perspectives(_table(spark, folder, "conversations"))


def sentencepiece_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    texts = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = texts.withColumn("pieces", pieces_and_text("text"))
    ids = F.col("pieces.ids")
    return encoded.select("doc_id", ids.alias("ids"), F.size(ids).alias("n_ids"), (F.col("pieces.text") == F.col("text")).alias("round_trip"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: how much of each fixed format, and where all of it stands."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size("base_spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(RULES)]
    digest = F.sha2(spans_text(F.col("base_spans")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading components; ``deviation`` is NULL where it exceeds a long."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and token measures of every document, and whether it is kept."""
    return quality_rules(_table(spark, folder, "documents"))
