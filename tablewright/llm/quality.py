"""Quality rules as a cascade: the rule that rejects most for its cost comes first.

A row is done with at the first rule that rejects it. Each rule's cost and the share of rows that it rejects
are measured on a small sample, so the order follows the machine and the data; which rows are kept does not
depend on it.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import WHITE_SPACE, words_of
from tablewright.workspace import reread, run_dir, table

#: About so many rows are timed to order the rules; which rows are kept does not depend on them.
SAMPLE_ROWS = 2000
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: A rule rejects a text for which it is true. Shares are of words, characters or lines.
RULES = {
    "marked_words": "10 * regexp_count(text, '[#*$%&|<>]') > 3 * size(words)",
    "word_length": "array_size(words) > 0 AND length(array_join(words, '')) NOT BETWEEN 2 * size(words) AND 25 * size(words)",
    "few_letters": r"2 * length(regexp_replace(text, '[^\\p{L}]+', '')) < length(array_join(words, ''))",
    "one_word_over_and_over": "20 * size(array_distinct(words)) < size(words)",
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """All rows with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words stand between ASCII white space. ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` the words that lie in a five-word window found at least twice in the text. Null
    and blank texts have no words and zero counts. Rows and other columns pass through as they are; columns with the new names are replaced.
    """
    documents = documents.drop("words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = documents.withColumn("words", words_of(F.col("text"))).withColumn("_lines", lines)
    counted = counted.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("_hashes"),
    )
    windows = F.expr(
        f"transform(sequence(0, size(_hashes) - {REPEAT_WINDOW}), i -> xxhash64("
        + ", ".join(f"_hashes[i + {k}]" for k in range(REPEAT_WINDOW))
        + "))"
    )
    no_places = F.array().cast("array<int>")
    counted = counted.withColumn("_windows", F.when(F.col("n_words") >= REPEAT_WINDOW, windows))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    # Sorted by hash, equal windows are neighbours; their places in order tell how many words they cover.
    in_order = F.sort_array(F.transform("_windows", lambda window, place: F.struct(window.alias("window"), place.alias("place"))))
    counted = counted.withColumn("_sorted", F.when(repeats, in_order))
    twice = F.expr("filter(_sorted, (w, i) -> w.window <=> get(_sorted, i - 1).window OR w.window <=> get(_sorted, i + 1).window).place")
    counted = counted.withColumn("_places", F.when(F.col("_sorted").isNotNull(), F.sort_array(twice)).otherwise(no_places))
    covered = F.expr(f"aggregate(_places, struct(0L AS words, -{REPEAT_WINDOW} AS last), (a, p) -> struct(a.words + least({REPEAT_WINDOW}, p - a.last) AS words, p AS last), a -> a.words)")
    return counted.withColumn("n_repeat_words", covered).drop("_lines", "_hashes", "_windows", "_sorted", "_places")


def order_rules(rows: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by measured rejections per second on about ``sample_rows`` of the rows, best first."""
    spark = rows.sparkSession
    share = min(1.0, sample_rows / max(1, rows.count()))
    sample = reread(spark, rows.select("text").sample(share, seed=1), run_dir(spark, "rule-costs") + "/sample")
    sample = sample.withColumn("words", words_of(F.col("text")))

    def seconds(rule: str) -> tuple[float, int]:
        began = time.monotonic()
        rejected = sample.agg(F.count_if(F.expr(rule)), F.sum(F.size("words"))).first()[0]
        return time.monotonic() - began, rejected

    seconds("false")  # compiles and warms what all rules share
    idle = seconds("false")[0]
    measured = {name: seconds(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -measured[name][1] / max(measured[name][0] - idle, 1e-3))


def rejected_by_cascade(rules: dict[str, str], order: list[str]) -> Column:
    """True for rows that a rule rejects; later rules are not evaluated then."""
    return reduce(lambda done, name: done | F.coalesce(F.expr(rules[name]), F.lit(False)), order, F.lit(False))


def judge_quality(documents: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """All rows with their text statistics, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ten words, or with over a fifth of their words in repeated windows.
    ``kept`` is false for these and for texts that a rule rejects. A null text has no words and is not kept. An
    empty table gives no rows.
    """
    rules = rules or RULES
    order = order_rules(documents, rules)
    counted = text_statistics(documents)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = counted.withColumn("base_failed", base_failed)
    return counted.withColumn("kept", ~(F.col("base_failed") | rejected_by_cascade(rules, order))).drop("words")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    judged = judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")
