"""Jobs over the corpus of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aularisk.llm.bpe import decode_documents, encode_documents
from aularisk.llm.exact_dedup import exact_duplicates
from aularisk.llm.language import label_languages, train_languages
from aularisk.llm.license_scan import scan_licenses
from aularisk.llm.ngram_join import similar_groups
from aularisk.llm.packing import pack_documents
from aularisk.llm.phrases import collocations
from aularisk.llm.quality_rules import apply_quality_rules
from aularisk.llm.sharding import regular_tree, shard_documents
from aularisk.llm.substring_dedup import remove_repeated_passages
from aularisk.llm.tables import documents
from aularisk.llm.token_files import read_token_files, write_token_files
from aularisk.llm.toxicity import score_toxicity, train_toxicity
from aularisk.llm.whitening import whiten
from aularisk.session import new_folder


def byte_bpe() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_groups(documents(spark, folder))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept and removed per document when repeated 20-word passages go."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text's ids and of the text decoded from them."""
    coded = decode_documents(encode_documents(documents(spark, folder), byte_bpe()), byte_bpe())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, blanks aside."""
    return exact_duplicates(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out quarter."""
    docs = documents(spark, folder)
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~out)
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 512 to 8192 words."""
    return pack_documents(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25."""
    return shard_documents(documents(spark, folder), regular_tree(24), regular_tree(24, added=1))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of line-first cleaning per document."""
    return apply_quality_rules(documents(spark, folder)).drop("cleaned", "carried")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in each language."""
    return collocations(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading components, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without the held-out fifth."""
    docs = documents(spark, folder)
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return label_languages(docs, train_languages(docs.where(~out))).select(
        "doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and check-sum each document."""
    path = new_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, byte_bpe())
    return checksummed(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")


def checksummed(tokens: DataFrame) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""
    import zlib

    import pyarrow as pa

    def run(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().tobytes()) for ids in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.select("id", "start", "n_tokens", "ids").mapInArrow(
        run, f"id {kind}, start long, n_tokens long, ids_crc32 long")
