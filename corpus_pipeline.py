"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the stage before it kept.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it back, so a
lost executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aularisk.llm.exact_dedup import drop_exact_duplicates
from aularisk.llm.ngram_join import similar_groups
from aularisk.llm.packing import pack_documents
from aularisk.llm.quality_rules import apply_quality_rules
from aularisk.llm.substring_dedup import remove_repeated_passages
from aularisk.session import new_folder


def _with_text(judged: DataFrame, text: str, like: DataFrame) -> DataFrame:
    """The columns of ``like`` with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return judged.select(*[(new[c] if c in new else F.col("carried")[c]).alias(c) for c in like.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Poor lines go, and so do documents that are mostly poor."""
    judged = apply_quality_rules(docs, carry=[c for c in docs.columns if c != "text"])
    return _with_text(judged.where("kept"), "cleaned", docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of texts that are equal but for blanks stays."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts stays."""
    gone = similar_groups(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 20 words and more stay only where they stand first; line breaks and indentation stay."""
    cut = remove_repeated_passages(docs, carry=[c for c in docs.columns if c != "text"], keep_blanks=True)
    return _with_text(cut, "kept", docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
