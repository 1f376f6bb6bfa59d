"""Removal of passages that repeat within or across documents.

Every three consecutive lines of a document form a window, and so do one or two lines that have
50 words or more. A window seen before, in an earlier document or further up, is a repeat, and
the lines that repeats cover are removed. Short lines that recur, such as a greeting, are left
alone, and so is each passage's first occurrence: whatever is removed still stands earlier in
the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
LONG_LINE = 50


def _windows(lines: Column, size: int, long_line: int) -> Column:
    """(first line, number of lines, hash) of all runs of `size` lines, and of shorter ones with `long_line` words.

    A text of fewer lines is one run.
    """
    def run(start: Column, length: Column) -> Column:
        return F.struct(start.alias("at"), length.alias("n"), F.xxhash64(F.slice(lines, start + 1, length)).alias("window"))

    def long_runs(words: Column, length: int) -> Column:
        placed = F.transform(words, lambda total, i: F.struct(i.alias("at"), total.alias("words")))
        return F.transform(F.filter(placed, lambda p: p["words"] >= long_line), lambda p: run(p["at"], F.lit(length)))

    n = F.size(lines)
    runs = [F.transform(F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))), lambda i: run(i, F.least(n, F.lit(size))))]
    words = total = F.transform(lines, lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
    for length in range(1, size):
        if length > 1:  # past the last line the sum is null
            total = F.zip_with(total, F.slice(words, length, n), lambda a, b: a + b)
        runs.append(long_runs(total, length))
    return F.concat(*runs)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   long_line: int = LONG_LINE) -> DataFrame:
    """Remove from each text the lines of repeated windows; add removed_lines (long).

    The first occurrence is that of the smallest id and, in a document, the topmost. A text of
    fewer lines than a window is one window, so a later copy of a short text ends up empty.
    Rows equal in id and text are one document and get the same result. Null and blank texts
    stay as they are. A null id comes before all others. A column removed_lines is replaced.
    """
    docs = docs.drop("removed_lines").withColumn("_doc", F.xxhash64(F.col(id_col), F.col(text_col)))
    # A column of its own, as functions over arrays would split the text anew for each element.
    docs, lines = docs.withColumn("_lines", F.split(F.col(text_col), "\n", -1)), F.col("_lines")
    found = (docs.filter(F.trim(F.col(text_col)) != "")
             .select("_doc", F.col(id_col).alias("_id"), F.inline(_windows(lines, window, long_line))))
    place = F.struct("_id", "_doc", "at")
    first = (found.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter(F.col("first") != F.col("last")).select("window", "first"))
    repeats = found.join(first, "window").filter(place != F.col("first"))
    covered = repeats.groupBy("_doc").agg(F.collect_set(F.struct("at", "n")).alias("_repeats"))

    gone = F.flatten(F.transform("_repeats", lambda r: F.sequence(r["at"], r["at"] + r["n"] - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return (docs.drop("_lines").join(covered, "_doc", "left").withColumn("_lines", F.split(F.col(text_col), "\n", -1))
            .withColumn("_left", left)
            .withColumn("removed_lines", F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col("_repeats").isNull(), F.col(text_col)).otherwise(
                F.array_join(F.transform("_left", lambda i: F.get(lines, i)), "\n")))
            .drop("_doc", "_repeats", "_lines", "_left"))
