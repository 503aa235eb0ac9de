"""Passages that repeat across a corpus, found by overlapping windows of lines.

Every run of three consecutive lines is hashed, and so is every run of one or
two lines that holds over 50 words.  A window that occurs more than once keeps
its first occurrence, by ``doc_id`` and place; the lines that later occurrences
cover are removed.  Short lines that many documents share by nature, such as
greetings, are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpay.llm.storage import stored

WINDOW = 3
LONG_WORDS = 50
# A line keeps the blank lines that follow it.
_LINE_BREAK = r"\n(?=[ \t\x0B\f\r]*\S)"


def _windows(docs: DataFrame) -> DataFrame:
    """``at (doc_id, text_key, place), size, window`` for every run of three
    lines, and for every shorter run of over 50 words."""
    lines = F.transform(F.split("text", _LINE_BREAK), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))
    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines"))
    counted = keyed.select("*", F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("words"))

    def runs(size: int) -> Column:
        starts = F.when(F.size("lines") >= size, F.sequence(F.lit(1), F.size("lines") - size + 1)).otherwise(
            F.array().cast("array<int>"))
        if size < WINDOW:
            total = lambda start: sum((F.element_at("words", start + k) for k in range(1, size)), F.element_at("words", start))
            starts = F.filter(starts, lambda start: total(start) > LONG_WORDS)
        return F.transform(starts, lambda start: F.struct(
            (start - 1).alias("place"), F.lit(size).alias("size"),
            F.unhex(F.md5(F.array_join(F.slice("lines", start, size), "\n"))).alias("window")))

    each = counted.select("doc_id", "text_key", F.explode(F.concat(*map(runs, range(1, WINDOW + 1)))).alias("run"))
    return each.select(F.struct("doc_id", "text_key", "run.place").alias("at"), "run.size", "run.window")


def _kept_lines(lines: Column, covered: Column) -> Column:
    """Lines outside the sorted places ``covered``: the gap between each of
    those and the next one."""
    edges = F.concat(F.array(F.lit(-1)), covered, F.array(F.size(lines)))
    gap = lambda start, stop: F.slice(lines, start + 2, stop - start - 1)
    return F.flatten(F.zip_with(F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1), gap))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the added column
    ``removed_lines``.

    Lines are compared without the white space around them; blank lines belong
    to the line before them.  A text of fewer than three lines and at most 50
    words has no window and stays as it is, as do null and empty texts.  Where a passage repeats
    within one text, its first occurrence stays; of a line repeated many times
    in a row, one remains.  A text whose every line was seen before becomes
    empty.  Rows that repeat both ``doc_id`` and ``text`` count as one
    document and are treated alike; rows without an id come first.  Other
    columns are kept, except that ``removed_lines`` is replaced.
    """
    windows = _windows(docs)
    repeated = stored(windows.groupBy("window").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("window").alias("again"), "first"), "repeated-windows")
    later = windows.join(repeated, F.col("window") == F.col("again")).where("at > first")
    covered = later.groupBy(F.col("at.doc_id").alias("_id"), F.col("at.text_key").alias("_key")).agg(
        F.collect_set(F.struct("at.place", "size")).alias("runs")).select("_id", "_key", F.sort_array(F.array_distinct(F.flatten(
            F.transform("runs", lambda run: F.sequence(run["place"], run["place"] + run["size"] - 1))))).alias("covered"))
    whole = docs.select(F.struct("*").alias("row"), "text", "doc_id", F.xxhash64("text").alias("text_key"))
    found = whole.join(
        covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "row", "text", "covered", F.when(F.col("covered").isNotNull(), F.split("text", _LINE_BREAK)).alias("lines"))
    found = found.select("row", "text", "covered", "lines", _kept_lines(F.col("lines"), F.col("covered")).alias("kept"))
    cut = F.col("covered").isNotNull()
    text = F.when(cut, F.array_join("kept", "\n")).otherwise(F.col("text")).alias("text")
    removed = F.when(cut, F.size("lines") - F.size("kept")).otherwise(0).cast("bigint").alias("removed_lines")
    names = [c for c in docs.columns if c != "removed_lines"]
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in names], removed)
