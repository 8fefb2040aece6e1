"""Finding licence notices in running text."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aularisk.llm.license_notices import LICENSES
from aularisk.llm.tables import let

WIDTH = 5
#: Notices of fewer words than ``SHORT`` are held to every word, through runs of three.
SHORT, SHORT_WIDTH = 14, 3


def _words(text: Column) -> Column:
    """Letters and digits in lower case; anything else separates words."""
    inner = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.split(inner, " ")


def _shingles(ws: Column, width: int) -> Column:
    """Every run of ``width`` words as a hash; texts of fewer words have none."""
    return F.when(F.size(ws) < width, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(ws) - width, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)])))


def _templates(docs: DataFrame, licenses: dict[str, tuple[str, ...]], bands: int) -> DataFrame:
    """Per notice and band: the shingle with the smallest hash, and where it stands.

    ``must`` holds the shingles that no window may lack, ``slack`` the words
    that a window reaches over the notice's length on each side.  A short
    notice must be there as a whole, so its last shingle alone retrieves it.
    """
    notices = [{"license": name, "notice": i, "text": text, "keys": re.findall(r"\{(.*?)\}", text)}
               for name, texts in licenses.items() for i, text in enumerate(texts)]
    one = docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(notices)), "array<struct<license string, notice int, text string, keys array<string>>>")))
    read = one.withColumn("words", _words(F.col("text"))).withColumn("short", F.size("words") < SHORT)
    whole = F.when(F.col("short"), _shingles(F.col("words"), SHORT_WIDTH)).otherwise(_shingles(F.col("words"), WIDTH))
    keys = F.flatten(F.transform("keys", lambda k: let(_words(k), lambda ws: _shingles(ws, WIDTH))))
    shingles = read.withColumn("shingles", whole).where(F.size("shingles") > 0) \
        .withColumn("must", F.when(F.col("short"), F.col("shingles")).otherwise(keys)) \
        .withColumn("slack", F.when(F.col("short"), F.lit(0)).otherwise(F.ceil(F.size("shingles") / 4).cast("int")))

    def smallest(band: int) -> Column:
        return F.array_min(F.transform("shingles", lambda s, i: F.struct(
            F.xxhash64(s, F.lit(band)).alias("rank"), s.alias("hit"), i.alias("at"))))

    last = F.array(F.struct(F.element_at("shingles", -1).alias("hit"), (F.size("shingles") - 1).alias("at")))
    found = F.when(F.col("short"), last).otherwise(F.array_distinct(F.transform(
        F.array(*map(smallest, range(bands))), lambda p: F.struct(p["hit"].alias("hit"), p["at"].alias("at")))))
    return shingles.select("license", "notice", "short", "shingles", "must", "slack", F.explode(found).alias("p")) \
        .select("license", "notice", "short", "shingles", "must", "slack", "p.hit", "p.at")


def scan_licenses(docs: DataFrame, licenses: dict[str, tuple[str, ...]] | None = None, bands: int = 8,
                  min_pct: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents state a licence: one row per document, licence and notice found.

    A band is one min-hash over five-word shingles.  A text window is
    retrieved when it holds the notice's smallest shingle in any band; a window
    with a share ``c`` of the notice's shingles is missed with probability
    ``(1 - c) ** bands`` at most, under 0.002 % at 75 % and 8 bands.  The
    window's exact containment of the notice's shingles then decides.  Windows
    reach a quarter of the notice's length over it on both sides, so words put
    in between don't push the rest out.  Words that ``licenses`` has in braces,
    five at least, must stand as given, and so must notices of under 14 words;
    those of under three words are never found.

    Windows begin at any word, so they overlap everywhere; finds less than half
    a notice apart are one place.  Null, empty and short texts give no rows;
    rows repeated with the same id count once.  Returns ``id_col``,
    ``license``, ``notice``, ``n_places``, ``first_word`` and
    ``containment_pct``.
    """
    templates = _templates(docs, LICENSES if licenses is None else licenses, bands)
    # Bounded by the notices given: at most one shingle per notice and band.
    known = templates.select("short", "hit", (F.size("shingles") + F.col("slack")).alias("reach")).distinct().collect()

    def hits(short: bool) -> Column:
        """The known shingles of a text, each with the shingles around it."""
        own, all_ = [r for r in known if r.short == short], "__short" if short else "__long"
        reach = max((r.reach for r in own), default=0)
        begin = lambda i: F.greatest(i - reach, F.lit(0))
        return F.filter(F.transform(all_, lambda s, i: F.when(s.isin(list({r.hit for r in own})), F.struct(
            s.alias("hit"), i.alias("i"), begin(i).alias("from"), F.slice(all_, begin(i) + 1, 2 * reach + 1).alias("near")))),
            lambda h: h.isNotNull())

    read = docs.select(F.col(id_col), _words(F.col(text_col)).alias("__w")).select(
        id_col, _shingles(F.col("__w"), WIDTH).alias("__long"), _shingles(F.col("__w"), SHORT_WIDTH).alias("__short"))
    found = read.select(id_col, F.explode(F.concat(hits(False), hits(True))).alias("h")).select(id_col, "h.*")
    size, start = F.size("shingles"), F.col("i") - F.col("at")
    window = F.slice("near", F.greatest(start - F.col("slack") - F.col("from"), F.lit(0)) + 1, size + 2 * F.col("slack"))
    shared = F.size(F.array_intersect(window, F.col("shingles")))
    places = F.sort_array(F.collect_set("start"))
    return found.join(F.broadcast(templates), "hit") \
        .where(F.size(F.array_except("must", window)) == 0) \
        .select(id_col, "license", "notice", F.greatest(start, F.lit(0)).alias("start"), size.alias("size"),
                (100 * shared / F.size(F.array_distinct("shingles"))).alias("pct")) \
        .where(F.col("pct") >= min_pct) \
        .groupBy(id_col, "license", "notice") \
        .agg(places.alias("at"), F.max("size").alias("size"), F.max("pct").alias("containment_pct")) \
        .select(id_col, "license", "notice", F.size(F.filter("at", lambda s, k: (k == 0) | (
            2 * (s - F.get("at", k - 1)) >= F.col("size")))).cast("long").alias("n_places"),
            F.get("at", F.lit(0)).alias("first_word"), "containment_pct")
