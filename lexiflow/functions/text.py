"""Text rules as JVM-side column expressions.

Python's ``str.strip``/``str.split`` treat 29 characters as whitespace, while
Spark's ``trim`` removes only U+0020.  Every job that strips or splits text uses
the set below so that results agree with the Python tools the data comes from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters (Python's str.isspace set): U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regex character class (Java and RE2 syntax).
WHITESPACE_CLASS = (
    r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
WORD_RUN = WHITESPACE_CLASS.replace("[", "[^", 1) + "+"

# Tokens that a raw read treats as missing values (the default NA list of
# pandas' CSV reader), compared exactly and unstripped.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A template slot: '{{', the shortest run of characters other than LF, '}}'.
PLACEHOLDER = r"\{\{[^\n]*?\}\}"
# A decimal digit of any script (Unicode category Nd).
DIGIT = r"\p{Nd}"
NON_ASCII = r"[^\x00-\x7F]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for null or whitespace-only values."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def null_like(c: str | Column) -> Column:
    """Map empty strings and NA tokens to null, keep every other value as is."""
    c = col_of(c)
    return F.when((c == "") | c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def word_count(c: str | Column) -> Column:
    """Number of maximal non-whitespace runs; null for null."""
    c = col_of(c)
    return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(
        F.regexp_count(c, F.lit(WORD_RUN)).cast("long")
    )


def words(c: str | Column) -> Column:
    """Array of the non-whitespace runs of a text."""
    return F.regexp_extract_all(col_of(c), F.lit("(" + WORD_RUN + ")"), 1)


def has_placeholder(c: str | Column) -> Column:
    return col_of(c).rlike(PLACEHOLDER)


def has_digit(c: str | Column) -> Column:
    return col_of(c).rlike(DIGIT)


def has_non_ascii(c: str | Column) -> Column:
    return col_of(c).rlike(NON_ASCII)


# --- the same rules as DuckDB SQL fragments, for the queries tests compare with ---

def sql_strip(expr: str) -> str:
    """DuckDB expression stripping ``expr`` like :func:`strip`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def sql_word_count(expr: str) -> str:
    return f"CAST(len(regexp_extract_all({expr}, '{WORD_RUN}')) AS BIGINT)"


def sql_null_like(expr: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in NA_TOKENS)
    return f"(CASE WHEN {expr} = '' OR {expr} IN ({tokens}) THEN NULL ELSE {expr} END)"
