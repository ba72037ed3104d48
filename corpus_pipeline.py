"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the folder of tables; all but the last return
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepulse.llm.components import ensure_checkpoint_dir
from tablepulse.llm.jaccard_join import similarity_components
from tablepulse.llm.packing import pack_documents
from tablepulse.llm.personal_data import find_personal_data, redact
from tablepulse.llm.toxicity import fit, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model scores below one half."""
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(model, docs) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that near-duplicate links connect."""
    groups = similarity_components(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the kind of data it was."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    clean = found.select("doc", redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences, alike documents side by side."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet in the shared checkpoint folder and read again."""
    ensure_checkpoint_dir(spark)
    folder = spark.sparkContext.getCheckpointDir()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    started = spark.sql("select uuid()").first()[0]
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/pipeline-{started}/{step}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
