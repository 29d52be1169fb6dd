"""Matching of hand-typed names to registered ones despite typing errors.

Two names at most k edits apart hold the same characters once at most k are taken from each.
So both sides are joined on what is left of their characters, whatever their order, and only names that meet
there are compared. Common words in names do not matter: a form is a whole name less k characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.session import materialize


def comparable_name(name: str | Column) -> Column:
    """A name as it is compared: lower case, without the spaces around it."""
    return F.lower(F.trim(F.col(name) if isinstance(name, str) else name))


def shortened(names: DataFrame, deletions: int) -> DataFrame:
    """``[name, form]``: the characters of each name with 0 to ``deletions`` of them taken away, each form once.

    A form is the sum of its characters' hashes, so their order does not count. Characters are taken in the order
    of their hashes, one generator step each, and of equal ones the first, so no form comes twice and no array grows
    with more than the name's length. ``rest`` are those that may still be taken; behind them, nothing is.
    """
    # 44 bits a character: sums of names of up to 500,000 characters fit a long.
    hashes = F.transform(F.split("name", ""), lambda c: F.shiftrightunsigned(F.xxhash64(c), 20))
    forms = names.select("name", F.array_sort(hashes).alias("rest"))
    forms = forms.select("name", "rest", F.aggregate("rest", F.lit(0).cast("long"), lambda total, h: total + h).alias("form"))
    for _ in range(deletions):
        first = F.expr("filter(sequence(0, size(rest)), i -> i = 0 OR NOT get(rest, i) <=> get(rest, i - 1))")
        forms = forms.select("name", "rest", "form", F.explode(first).alias("at")).select(
            "name", F.expr("slice(rest, at + 2, size(rest))").alias("rest"), F.expr("form - coalesce(get(rest, at), 0)").alias("form")
        )
    return forms.select("name", "form")


def possible_matches(names: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """``[name, match]``: every pair that may be at most ``edits`` apart, each once; both inputs are ``[name]``.

    Forms are far larger than the names they come from, so they are always shuffled, never sent whole to every task.
    """
    forms = shortened(known, edits).withColumnRenamed("name", "match").hint("merge")
    return shortened(names, edits).join(forms, "form").select("name", "match").distinct()


def closest_names(names: DataFrame, known: DataFrame, edits: int = 2, short: int = 12) -> DataFrame:
    """The nearest ``known`` names of each name: ``[name, distance, match]``, one row per match.

    Both inputs are ``[name]``, without repeats or nulls. ``distance`` is the number of characters to insert, delete or
    replace, at most ``edits``, and at most one for names of fewer than ``short`` characters. Names without a match
    have no rows. Names are looked up with no edit first, then one, and so on; each step takes only those still
    without a match, so the many forms of the last step are made for few names. A name with c different characters
    has about c² / 2 forms with two deletions.
    """
    found = names.join(known, "name").select("name", F.lit(0).alias("distance"), F.col("name").alias("match"))
    left = materialize(names.join(known, "name", "left_anti"), "names-not-registered")
    for distance in range(1, edits + 1):
        if distance > 1:
            left = left.where(F.char_length("name") >= short)
        near = possible_matches(left, known, distance).where(F.levenshtein("name", "match") == distance)
        near = materialize(near.select("name", F.lit(distance).alias("distance"), "match"), "names-near")
        found = found.unionByName(near)
        left = left.join(near, "name", "left_anti")
    return found
