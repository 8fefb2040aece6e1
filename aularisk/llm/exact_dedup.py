"""Exact duplicates: texts that are equal once blanks are deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aularisk.llm.tables import without_blanks
from aularisk.session import stored


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its group of equal texts and the row that stays.

    Rows are grouped by the 128-bit hash of the text without blanks *and* by
    that text itself, so the grouping compares bytes and a hash collision
    can't merge two texts.  Equal texts collapse inside each task before the
    shuffle; a text that a third of all rows hold costs one row per task.

    Of a group, the row with the longest original text stays, then the
    smallest id.  Null texts count as empty and form a group with other empty
    texts.  Null ids come after all others.  Of rows repeated with the same id
    and text length exactly one stays.  An empty table gives an empty result.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without blanks), ``text_md5`` and ``n_chars``.
    """
    bare = docs.select(
        F.col(id_col).alias("id"), without_blanks(F.col(text_col)).alias("bare"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"))
    hashed = bare.withColumn("md5", F.unhex(F.md5("bare")))
    # The smallest struct is the longest text, then the smallest id that isn't null.
    rank = F.struct((-F.col("n_chars")).alias("neg_chars"), F.col("id").isNull().alias("no_id"), "id")
    groups = stored(
        hashed.groupBy("md5", "bare").agg(F.count(F.lit(1)).alias("group_size"), F.min(rank).alias("best"))
        .select("md5", F.unhex(F.sha2("bare", 256)).alias("sha"), "group_size", "best"), "equal-texts")
    # Repeated rows are carried as a count, so that one of them can stay.
    rows = stored(
        hashed.select("id", "n_chars", "md5", F.unhex(F.sha2("bare", 256)).alias("sha"))
        .groupBy("id", "n_chars", "md5", "sha").agg(F.count(F.lit(1)).cast("int").alias("copies")), "text-keys")
    joined = rows.join(groups, ["md5", "sha"]) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    kept = (F.col("copy") == 1) & F.col("id").eqNullSafe(F.col("best.id")) \
        & (F.col("n_chars") == -F.col("best.neg_chars"))
    return joined.select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size", kept.alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"), F.lower(F.hex("md5")).alias("text_md5"), "n_chars")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows are found again by id, text hash and length.  Where several rows
    share all three, any one of them is returned.
    """
    found = exact_duplicates(docs, id_col, text_col)
    stay = found.where("kept").select(
        F.col(id_col).alias("__id"), F.col("text_md5").alias("__md5"), F.col("n_chars").alias("__chars"))
    twins = found.groupBy(id_col, "text_md5", "n_chars").agg((F.count(F.lit(1)) > 1).alias("__twins")) \
        .where("__twins").select(F.col(id_col).alias("__id2"), F.col("text_md5").alias("__md5"),
                                 F.col("n_chars").alias("__chars"), "__twins")
    stay = stay.join(twins, (stay["__id"].eqNullSafe(twins["__id2"])) & (stay["__md5"] == twins["__md5"])
                     & (stay["__chars"] == twins["__chars"]), "left") \
        .select(stay["__id"], stay["__md5"], stay["__chars"], F.coalesce("__twins", F.lit(False)).alias("__twins"))
    stay = stored(stay, "kept-texts")
    keyed = docs.withColumn("__key", F.md5(without_blanks(F.col(text_col)))) \
        .withColumn("__n", F.coalesce(F.length(text_col), F.lit(0)))
    out = keyed.join(stay, keyed[id_col].eqNullSafe(stay["__id"]) & (keyed["__key"] == stay["__md5"])
                     & (keyed["__n"] == stay["__chars"]))
    single = out.where("not __twins").select(*docs.columns)
    again = out.where("__twins").dropDuplicates(["__id", "__md5", "__chars"]).select(*docs.columns)
    return single.unionByName(again)
