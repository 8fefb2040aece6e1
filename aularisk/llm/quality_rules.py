"""Line-first cleaning: drop poor lines, then reject documents that lose too much."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aularisk.llm.tables import let, without_blanks, words

#: Phrases of page furniture. A short line that is mostly made of them is boilerplate.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "log in", "privacy policy", "read more", "sign in", "sign up",
    "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "nach oben", "newsletter abonnieren",
    "nutzungsbedingungen", "weiterlesen", "zum inhalt springen",
    "aller au contenu", "conditions d'utilisation", "haut de page", "lire la suite", "politique de confidentialité",
    "se connecter", "tous droits réservés",
    "aviso legal", "iniciar sesión", "leer más", "política de cookies", "política de privacidad",
    "todos los derechos reservados", "volver arriba",
)

_FURNITURE = r"(?iu)\b(?:" + "|".join(BOILERPLATE) + r")\b"

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the verdict on the document."""

    #: A line fails when at least this share of its words ends in "!!", "??" or "...".
    max_emphasis: float = 0.5
    #: Lines with at least so many separators, and under ``words_per_separator`` words for each, are menus.
    menu_separators: int = 3
    words_per_separator: float = 4.0
    #: Boilerplate phrases count in lines of at most so many words, and 12 times as many characters,
    boilerplate_words: int = 20
    #: where they hold at least this share of the characters.
    boilerplate_share: float = 0.5
    #: A line fails when symbols are over this share of its characters.
    max_symbols: float = 0.25
    #: A document is rejected when failed lines hold over this share of its word characters.
    max_loss: float = 0.5


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


#: A line under a table's head, such as ``|---|:-:|`` or ``--- | ---``.
_RULER = r"[ \t]*+(?:\|[ \t]*+)?:?-++:?[ \t]*+(?:\|[ \t]*+(?::?-++:?[ \t]*+)?)++\r?"
#: One line of a table: the head above a ruler, or the next line with a bar after another table line.
_TABLE_LINE = rf"(?m)(?:^(?=[^\n|]*+\|[^\n]*+\n{_RULER}$)|\G(?!\A)(\n))([^\n|]*+\|[^\n]*+)"
#: Put before table lines; a text's own \x01 is written as \x01e meanwhile.
_MARK = "\x01t"


def marked_tables(text: Column) -> Column:
    """The text with a mark before every line of the tables that have a ruler under their head."""
    own = F.replace(text, F.lit("\x01"), F.lit("\x01e"))
    return F.when(text.contains("|") & text.contains("-"), F.regexp_replace(own, _TABLE_LINE, f"$1{_MARK}$2")).otherwise(own)


def unmarked(text: Column) -> Column:
    """The text as it was before ``marked_tables``."""
    return F.when(text.contains("\x01"), F.replace(F.replace(text, F.lit(_MARK), F.lit("")), F.lit("\x01e"), F.lit("\x01"))) \
        .otherwise(text)


def _without_borders(line: Column, in_table: Column) -> Column:
    """The line without the bars that are a table's borders or the operator ``||``."""
    row = line.rlike(r"^\s*\|.*\|\s*$") | in_table
    return F.when(~line.contains("|"), line).when(row, F.replace(line, F.lit("|"), F.lit(""))) \
        .otherwise(F.replace(line, F.lit("||"), F.lit("")))


def line_fails(marked: Column, symbols: Column, rules: LineRules) -> Column:
    """Whether one line of a marked text breaks a punctuation, navigation or boilerplate rule.

    ``symbols`` is the number of symbols in the whole text.  Bars between a table's cells and in ``||`` are neither
    separators of a menu nor symbols.  Each rule begins with a cheap test, so
    that patterns run on few lines.
    """
    line = unmarked(marked)
    n = _count(line, r"[^ \t-\r]+")
    emphasis = _count(line, r"(?:!!|\?\?|\.\.\.)(?=[ \t-\r]|$)")
    bars = F.length(line) - F.length(F.replace(line, F.lit("|"), F.lit("")))
    bare = _without_borders(line, marked.startswith(_MARK))
    separators = F.length(bare) - F.length(F.replace(bare, F.lit("|"), F.lit("")))
    marked = line.contains("!!") | line.contains("??") | line.contains("...")
    short = F.length(line) <= 12 * rules.boilerplate_words
    return (marked & (emphasis >= F.greatest(F.lit(1), n * rules.max_emphasis))) \
        | ((bars >= rules.menu_separators) & (separators >= rules.menu_separators) & (n - separators < separators * rules.words_per_separator)) \
        | ((symbols > F.length(line) * rules.max_symbols) & (F.length(line) > 0)
           & (_count(bare, SYMBOLS) > F.length(line) * rules.max_symbols)) \
        | (short & line.rlike(_FURNITURE) & (n <= rules.boilerplate_words)
           & (F.length(F.regexp_replace(line, _FURNITURE, "")) <= F.length(line) * (1 - rules.boilerplate_share)))


def repeated_window_words(ws: Column, width: int = 5) -> Column:
    """Words inside windows of ``width`` words that the same text holds at least twice."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(ws) - width),
                         lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(width)]))

    def covered(hs: Column) -> Column:
        pairs = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal hashes are neighbours now; each window with such a neighbour repeats.
        def starts(ps: Column) -> Column:
            same = F.filter(ps, lambda p, k: (F.get(ps, k - 1)["h"].eqNullSafe(p["h"]))
                            | (F.get(ps, k + 1)["h"].eqNullSafe(p["h"])))
            return F.sort_array(F.transform(same, lambda p: p["i"]))

        def total(at: Column) -> Column:
            return F.aggregate(F.transform(at, lambda p, k: F.least(
                F.lit(width), F.coalesce(F.get(at, k + 1) - p, F.lit(width)))), F.lit(0), lambda a, x: a + x)

        return let(let(pairs, starts), total)

    def repeats(hs: Column) -> Column:
        return F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(covered(hs))

    return F.when(F.size(ws) <= width, F.lit(0)).otherwise(let(hashes, repeats)).cast("long")


def apply_quality_rules(docs: DataFrame, rules: LineRules = LineRules(), min_words: int = 10,
                        max_repeat_pct: int = 20, id_col: str = "doc_id", text_col: str = "text",
                        carry: Sequence[str] = ()) -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Texts that are null, empty or blank have no words and are rejected by
    ``min_words``.  Each row is judged by itself, so repeated rows get equal
    results and an empty table gives an empty one.

    ``cleaned`` holds the lines that pass, in order; ``kept`` is false for
    ``base_failed`` documents and for those whose failed lines hold over
    ``rules.max_loss`` of all word characters.  ``carried`` is a struct of the
    ``carry`` columns.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col), text.alias("__text"), words(text).alias("__words"),
                       _count(text, SYMBOLS).cast("long").alias("n_symbols"), F.split(text, "\n").alias("__lines"),
                       F.split(marked_tables(text), "\n").alias("__marked"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    measured = read.select(
        id_col, "carried", F.size("__words").cast("long").alias("n_words"), "n_symbols",
        F.length(without_blanks(F.col("__text"))).cast("long").alias("word_chars"),
        F.filter("__lines", lambda x: x.rlike(r"[^ \t-\r]")).alias("__full"),
        repeated_window_words(F.col("__words")).alias("n_repeat_words"),
        F.filter("__marked", lambda x: ~line_fails(x, F.col("n_symbols"), rules)).alias("__good"))
    # Filters on the result stop at a generator; further down they would repeat the measures for every word.
    measured = measured.select(F.inline(F.array(F.struct(*measured.columns))))
    cleaned = measured.select(
        id_col, "carried", "n_words", "word_chars", "n_symbols",
        (F.size("__full") - F.size(F.array_distinct("__full"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", unmarked(F.array_join("__good", "\n")).alias("cleaned"),
        ((F.col("n_words") < min_words)
         | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))).alias("base_failed"))
    lost = F.col("word_chars") - F.length(without_blanks(F.col("cleaned")))
    return cleaned.withColumn("lost_chars", lost.cast("long")) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= F.col("word_chars") * rules.max_loss))
