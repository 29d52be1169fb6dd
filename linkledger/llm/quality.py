"""Quality rules for texts, run as a short-circuit cascade.

``text_measures`` counts what the rules look at; ``RULES`` turn a text and its
counts into a verdict. ``cascade_order`` times every rule on a bounded sample
and notes how many rows it rejects there; rules that reject most per second go
first. ``quality_verdicts`` then evaluates them in that order inside one
``CASE``, which Spark stops at the first rule that rejects a row. The order
changes the cost, never the verdict.

Everything is a column expression; no Python runs on the rows.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.session import materialize

#: The white space between words.
BLANKS = " \t\n\x0b\x0c\r"
#: Words in the windows that are compared to find repeated wording.
WINDOW = 8


def _repeated_windows(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: the words inside windows that occur twice or more in ``words``."""
    def joined(column: str, step: int) -> Column:
        """Hashes of neighbours ``step`` apart: windows twice as long."""
        later = F.slice(column, step + 1, F.greatest(F.size(column) - step, F.lit(0)))
        pairs = F.zip_with(column, later, lambda a, b: F.xxhash64(a, b))
        return F.slice(pairs, 1, F.greatest(F.size(column) - step, F.lit(0)))

    hashed = docs.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        hashed = hashed.withColumn("windows", joined("windows", step))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn(
        "runs",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )

    def twice(x: Column, i: Column) -> Column:
        before, after = F.get("runs", i - 1)["h"], F.get("runs", i + 1)["h"]
        return before.eqNullSafe(x["h"]) | after.eqNullSafe(x["h"])

    places = ordered.withColumn("places", F.sort_array(F.transform(F.filter("runs", twice), lambda x: x["i"])))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda a: a["n"],
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "windows", "runs", "places"
    )


def _counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``text_measures`` without ``n_repeat_words``, by far the dearest; ``words`` and ``lines`` stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = text
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return docs.withColumns(
        {
            "words": F.array_remove(F.split(spaced, " ", -1), ""),
            "lines": lines,
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        }
    ).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        }
    )


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of each text added; existing columns of these names are replaced.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one), ``n_repeat_words`` (words in 8-word windows that occur twice
    or more). A null text counts as an empty one: every count is 0.
    """
    return _repeated_windows(_counts(docs, text_col)).drop("words", "lines")


def too_short() -> Column:
    return F.col("n_words") < 20


def base_failed() -> Column:
    """Too short, or mostly repeated wording."""
    return too_short() | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rejection_rules(text_col: str = "text") -> dict[str, Column]:
    """Named conditions that reject a text, over the text and its measures."""
    text = F.col(text_col)

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, ""))

    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "repeated lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "capitals": 2 * count(r"\P{Lu}+") > F.col("word_chars"),
        "digits": 3 * count("[^0-9]+") > F.col("word_chars"),
        "cut-off lines": 10 * F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)[\x20\t\r]*$")) > 3 * F.col("n_lines"),
        "bullet lines": 10 * F.regexp_count(text, F.lit(r"(?m)^[\x20\t]*[-*•●]")) > 9 * F.col("n_lines"),
    }


def cascade_order(
    docs: DataFrame, rules: Mapping[str, Column], text_col: str = "text", sample_rows: int = 2000, repeats: int = 5
) -> list[str]:
    """Rule names, those that reject most rows per second first.

    Each rule runs over a sample of about ``sample_rows`` rows, taken
    ``repeats`` times so that its own cost stands out from that of a job. The share of
    rows follows from their number, so only sampled texts are measured.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = materialize(text_measures(docs.sample(share, seed=7).hint("rebalance"), text_col), "rule-sample")
    again = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def run(rule: Column) -> tuple[int, float]:
        start = time.perf_counter()
        hits = again.agg(F.count_if(rule)).first()[0]
        return hits, time.perf_counter() - start

    run(F.lit(False))
    idle = run(F.col("n_words") < 0)[1]
    gain = {}
    for name, rule in rules.items():
        hits, seconds = run(rule)
        gain[name] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def quality_verdicts(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """``docs`` with the text measures, ``base_failed`` and ``kept`` added.

    ``kept`` is false when the base rule or any rule of ``rejection_rules`` rejects
    the text. Defined cases: a null or empty text fails the base rule; repeated
    rows get equal verdicts; an empty table gives an empty result.
    """
    measured = text_measures(docs, text_col).withColumn("base_failed", base_failed())
    rules = rejection_rules(text_col)
    kept = F.when(F.col("base_failed"), F.lit(False))
    for name in cascade_order(docs, rules, text_col, sample_rows):
        kept = kept.when(rules[name], F.lit(False))
    return measured.withColumn("kept", kept.otherwise(F.lit(True)))


def keep_good_texts(docs: DataFrame, text_col: str = "text", sample_rows: int = 2000) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with the columns they had.

    Repeated wording is counted last, only in texts that all other rules let through. Null and
    empty texts are rejected; repeated rows fare alike; an empty table gives an empty result.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    texts = docs.select(row, F.col(text_col))
    rules = rejection_rules(text_col)
    passes = F.when(too_short(), F.lit(False))
    for name in cascade_order(texts, rules, text_col, sample_rows):
        passes = passes.when(rules[name], F.lit(False))
    # Spark moves a plain filter below the columns it needs, and would then repeat their
    # expressions many times over; one that isn't deterministic stays where it is.
    stays = F.spark_partition_id() >= 0
    left = _counts(texts, text_col).withColumn("kept", passes.otherwise(F.lit(True)) & stays).where("kept")
    return _repeated_windows(left).withColumn("kept", ~base_failed() & stays).where("kept").select("row.*")
