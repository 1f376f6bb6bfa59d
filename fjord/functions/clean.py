"""Column helpers for cleaning raw inputs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Lower-case a column name and turn spaces into underscores."""
    return re.sub(r"\s", "_", name.strip().lower())


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised form in one projection.

    Explicit `renames` (keyed by the original name) win. Two columns that end up
    with the same name are an error rather than a silent overwrite.
    """
    renames = renames or {}
    names = [renames.get(c, normalize_name(c)) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def null_if_short(col: Column | str, min_chars: int = 10) -> Column:
    """NULL a value whose decimal text has fewer than `min_chars` characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c.cast("string")) >= min_chars, c)


def text_to_double(col: Column | str) -> Column:
    """Trimmed text to double; sentinels such as '?', NULL or unreadable text give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast("double")


def fill_from_mapping(target: Column | str, by: Column | str, mapping: dict[str, str]) -> Column:
    """Fill a NULL `target` from an exact lookup of `by` in `mapping`; unknown keys stay NULL."""
    t = F.col(target) if isinstance(target, str) else target
    b = F.col(by) if isinstance(by, str) else by
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(t, F.try_element_at(lookup, b))


def count_non_null(cols: list[str]) -> Column:
    """Number of non-NULL values among `cols` on each row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def clean_label(name: Column | str, tag: str | None = None, suffix: Column | None = None) -> Column:
    """A name's leading letters and spaces, without `tag` and trimmed, then `suffix` if there is one.

    NULL if no letter is left.
    """
    c = F.col(name) if isinstance(name, str) else name
    text = F.replace(c, F.lit(tag), F.lit("")) if tag else c
    letters = F.trim(F.regexp_extract(text, "^[A-Za-z ]+", 0))
    return F.when(letters != "", F.concat_ws(" ", letters, suffix) if suffix is not None else letters)


def cast_measures(df: DataFrame, zero_filled: list[str], others: list[str]) -> DataFrame:
    """Measures as doubles; a missing value among `zero_filled` becomes 0, among `others` it stays NULL."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in zero_filled}
    return df.withColumns(filled | {c: F.col(c).cast("double") for c in others})
