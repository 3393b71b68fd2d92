"""String expressions that follow Python's string semantics where the catalogs need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII whitespace, the separators
# U+001C..U+001F, NEL, no-break space and the Unicode space separators.
PY_WHITESPACE = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
# The same characters as a plain string, for character-set trimming without a pattern.
PY_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Cased letters as Python counts them: the Unicode Uppercase, Lowercase and Titlecase properties.
_CASED = "\\p{IsUppercase}\\p{IsLowercase}\\p{IsTitlecase}"
# A cased letter right after a character that is neither cased nor a plain space.
_UNMARKED_WORD_START = f"(?<=[^{_CASED} ])(?=[{_CASED}])"
# Inserted before such letters and removed afterwards: U+FFFF, a noncharacter, then a space.
_MARK = "\uffff"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included (Python ``str.strip``)."""
    return F.btrim(c, F.lit(PY_WHITESPACE_CHARS))


def space_trim(c: Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Strip white space; a value left empty becomes null."""
    return F.nullif(py_strip(c), F.lit(""))


def normalize_category(c: Column) -> Column:
    """Strip, upper-case; blank becomes null."""
    return F.nullif(F.upper(py_strip(c)), F.lit(""))


def capitalize(c: Column) -> Column:
    """First character in title case and the rest lower-cased (Python ``str.capitalize``).

    The rest is cut from the lower-cased whole string, so context-dependent
    mappings (a final sigma) see the first character too.
    """
    first = F.substring(c, 1, 1)
    rest = F.substring(F.lower(c), F.length(F.lower(first)) + 1, 1 << 30)
    return F.concat(F.initcap(first), rest)


def title_case(c: Column) -> Column:
    """Python ``str.title``: the first letter of every run of cased letters in title case, the rest lower.

    ``initcap`` applies the same Unicode case mappings as Python but starts words
    only after a plain space.  A marker and a space are therefore inserted before
    every cased letter that follows some other non-cased character (``-``, a
    digit, a tab...), ``initcap`` runs once, and the markers are removed.  Text
    that already holds the marker is cut into cased and non-cased runs instead,
    and each run is capitalised on its own.
    """
    mark = _MARK + " "
    marked = F.regexp_replace(c, _UNMARKED_WORD_START, mark)
    fast = F.replace(F.initcap(marked), F.lit(mark), F.lit(""))
    runs = F.regexp_extract_all(c, F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    by_runs = F.array_join(F.transform(runs, F.initcap), "")
    return F.when(F.contains(c, F.lit(_MARK)), by_runs).otherwise(fast)


def contains_literal(haystack: Column, needle: Column) -> Column:
    """Case-insensitive literal substring test: ``%`` and ``_`` are ordinary characters."""
    return F.contains(F.lower(haystack), F.lower(needle))
