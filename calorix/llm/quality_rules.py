"""Line-first cleaning of documents with SQL functions only.

Every line is judged on its own: lines of symbols, shouting, navigation and stock phrases of web pages
are removed. A document is rejected when little text is left, when it is very short, or when much of
it repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8

#: Marks before and after the words of a Markdown heading.
HEADING, HEADING_MARKS = r"^\s*+#{1,6}\s", r"^\s*+#+|\s#+\s*+$"
#: Text between paired stars, as group 2.
EMPHASIS = r"(\*{1,3})(?=[^\s*])([^*]*[^\s*])\1"
#: A table row between outer bars.
TABLE_ROW = r"^\s*+\|.*\|\s*+$"
#: The line below a table's head. Where a text has one, its rows may go without outer bars.
TABLE_RULE = r"(?m)^[ \t]*+\|?+[ \t]*+:?-++:?[ \t]*+(\|[ \t]*+:?-++:?[ \t]*+)++\|?[ \t]*+$"

#: Openings of lines that pages carry around their text.
BOILERPLATE = (
    r"(?i)^\W*(skip to (the )?(main|content|navigation|search|footer)|"
    r"(log ?in|sign (in|up)) (to (comment|reply|continue|read|view|our|your account)|for (our|free)|or|now|here)|"
    r"subscribe (to (our|the|this)|now|today|here|for)|share (this (article|page|post|story|on|via)|on)|"
    r"read more (about|on|in)|click here|(we|this site) uses? cookies|accept (all )?cookies|all rights reserved|"
    r"please enable javascript)\b"
)
MENU_WORD = (
    r"(home|menu|log ?in|sign (in|up|out)|subscribe|share( this)?|read more|privacy policy|terms of (use|service)|"
    r"(next|previous) page|back to top|skip to \w+)\b"
)
#: Lines of menu items only: a usual first item, then short items set apart by signs, or more usual ones.
MENU = (
    rf"(?i)^[^\w|]*{MENU_WORD}"
    r"((\s*\|+\s*|\s+[/>\u00B7\u2022\u00BB-]\s+)[\w'&-]++(\s[\w'&-]++){0,2}|"
    rf"\W+({MENU_WORD}|(about( us)?|contact( us)?|news|blog|help|faq|search|shop|products|services|register)\b))*+\W*$"
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of consecutive words that occur more than once, the first time included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = bound(placed, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"]), x["i"])),
            lambda i: i.isNotNull(),
        ))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
        return F.aggregate(F.sort_array(places), start, lambda done, i: F.struct(
            (done["total"] + i + window - F.greatest(done["reach"], i)).alias("total"), (i + window).alias("reach")
        ))["total"]

    def hashes(listed: Column) -> Column:
        found = bound(F.transform(listed, lambda word: F.xxhash64(word)), lambda own: F.transform(
            own, lambda h, i: F.xxhash64(h, *(F.get(own, i + k) for k in range(1, window)))
        ))
        return F.slice(found, F.lit(1), F.size(listed) - window + 1)

    several = bound(words, lambda listed: F.when(F.size(listed) > window, bound(hashes(listed), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)
    ))))
    return F.coalesce(several, F.lit(0)).cast("long")


def line_passes(line: Column, has_table: Column) -> Column:
    """Whether a line with at least one word reads like text. Markdown's own marks are no symbols."""
    words = F.regexp_count(line, F.lit(" ")) + 1
    unmarked = F.when(line.rlike(HEADING), F.regexp_replace(line, HEADING_MARKS, "")).otherwise(line)
    for _ in range(2):  # Emphasis may hold emphasis.
        unmarked = F.regexp_replace(unmarked, EMPHASIS, "$2")
    bars = F.when(has_table | line.rlike(TABLE_ROW), F.regexp_count(line, F.lit(r"\|"))).otherwise(0)
    found = F.regexp_count(line, F.lit(SYMBOL))
    symbols = F.when(found < 3, found).otherwise(F.regexp_count(unmarked, F.lit(SYMBOL)) - bars)
    shouts = F.regexp_count(line, F.lit("!"))
    strewn = (symbols >= 3) & (3 * symbols >= words)
    shouted = (shouts >= 3) & (2 * shouts >= words)
    stock = (F.char_length(line) < 120) & (line.rlike(BOILERPLATE) | line.rlike(MENU))
    return ~(strewn | shouted | stock)


def judge_documents(docs: DataFrame, least_left: float = 0.5) -> DataFrame:
    """``docs`` with its text measured, cleaned and judged.

    Adds (or replaces) ``clean_text``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``. A document is kept when it has 20 words or more, at most 30% of
    them in repeated eight-word windows, and when at least ``least_left`` of its characters are in
    lines that pass. Lines without words count neither way. A null text has no words, so it fails; its
    ``clean_text`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    has_table = text.rlike(TABLE_RULE)
    measured = docs.withColumns({
        "word_chars": (F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "_words": bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))),
        "_lines": bound(lines, lambda found: F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated"),
            F.array_join(found, "").alias("all"),
            F.array_join(F.filter(found, lambda line: line_passes(line, has_table)), "\n").alias("passed"),
        )),
    })
    n_words, repeated = F.col("_words.n"), F.col("_words.repeated")
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    left = F.char_length("_lines.passed") >= least_left * F.char_length("_lines.all")
    return measured.withColumns({
        "clean_text": F.when(F.col("text").isNotNull(), F.col("_lines.passed")),
        "n_words": n_words,
        "n_dup_lines": F.col("_lines.repeated"),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": ~failed & left,
    }).drop("_words", "_lines")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
