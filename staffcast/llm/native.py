"""Column expressions over texts shared by the operators that stay in Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
BLANKS = " \t\n\x0b\x0c\r"
#: Most rows of a table that is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.lower(text)
    # Only letters beyond ASCII tell the two apart, so the slower way is for texts that have them.
    return F.when(F.octet_length(text) == F.length(text), plain).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def small_side(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcasting if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, combine: Callable[[Column, Column], Column], chunk: int = 128) -> Column:
    """For each number of an array the combination of those before it, starting from 0.

    Numbers are combined within chunks and chunks among each other, so a long array takes no time
    that grows with the square of its length.
    """

    def fold(numbers: Column, n: Column) -> Column:
        return F.aggregate(F.slice(numbers, F.lit(1), n), F.lit(0), combine)

    def placed(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda c: fold(c, F.size(c)))
        return bound(totals, lambda t: F.flatten(F.transform(chunks, lambda c, i: bound(fold(t, i), lambda first: F.transform(c, lambda _, k: combine(first, fold(c, k)))))))

    cut = bound(values, lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(chunk)), lambda i: F.slice(v, i, F.lit(chunk))))
    return bound(cut, placed)
