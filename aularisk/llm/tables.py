"""Reading the corpus, and its words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII blanks that separate words: space and \x09 to \x0D.
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text: runs of characters that aren't ASCII blanks."""
    plain = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    # Splitting at one plain character is much faster than at a pattern.
    return F.array_remove(F.split(plain, " "), "")


def without_blanks(text: Column) -> Column:
    """The text with every ASCII blank deleted; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
