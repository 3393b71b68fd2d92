"""Expressions over comma-joined label lists (genres, tags, studios)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from animelake.functions.text import py_strip, title_case


def split_literal(c: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces (``'A,,a'`` gives three)."""
    return F.split(c, re.escape(sep), -1)


def normalize_list(c: Column) -> Column:
    """Tidy a label list: split on ',', strip and title-case each entry, drop blanks,
    de-duplicate, sort by code point and join with ', '.  Nothing left gives null.

    Title case only looks at whether the previous character is a cased letter,
    and neither ',' nor white space is one, so title-casing the whole string
    equals title-casing each stripped entry.  The whole string is therefore
    title-cased once; entries are then split, trimmed by character set and
    tidied with built-in array functions.
    """
    entries = F.transform(split_literal(title_case(c), ","), py_strip)
    kept = F.array_sort(F.array_distinct(F.array_remove(entries, "")))
    return F.when(F.size(kept) > 0, F.array_join(kept, ", "))


def join_names(arr: Column, sep: str = ", ") -> Column:
    """Join the ``name`` field of an array of objects; null when the array is empty or null."""
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))
