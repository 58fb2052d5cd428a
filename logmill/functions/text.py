"""Column expressions for splitting text lines into fields.

Records in the user and activity files are whitespace-separated.  The
whitespace set is fixed: tab, LF, VT, FF, CR, the four information
separators U+001C..U+001F, and the Unicode space separators other than the
no-break spaces U+00A0, U+2007 and U+202F.  A token is a maximal run of any
other character.  Everything here is a built-in Spark expression, so parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters, as a regular-expression character-class body
# (understood alike by Java's regex engine and by RE2, so SQL statements of
# results can use it): tab, LF, VT, FF, CR, U+001C-U+001F, space, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+205F, U+3000.
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{205F}\x{3000}"
TOKEN = f"[^{WHITESPACE_CLASS}]+"

# The same set for Spark's (Java) regex engine: Java's whitespace predicate minus the
# line and paragraph separators U+2028 and U+2029.  One predicate per character is
# several times faster than testing the ranges one by one.
JVM_WS = r"[\p{javaWhitespace}&&[^\x{2028}\x{2029}]]"
JVM_NON_WS = r"[\P{javaWhitespace}\x{2028}\x{2029}]"

WHITESPACE_RUN = f"{JVM_WS}+"
LEADING_WHITESPACE = f"^{JVM_WS}+"

# Anchored tests on a raw line.  Possessive quantifiers never backtrack, and each
# stops scanning as soon as the answer is known, however long the line is.
AT_LEAST_THREE_TOKENS = f"^{JVM_WS}*+{JVM_NON_WS}++{JVM_WS}++{JVM_NON_WS}++{JVM_WS}++{JVM_NON_WS}"
SECOND_TOKEN_IF_INTEGER = f"^{JVM_WS}*+{JVM_NON_WS}++{JVM_WS}++([+-]?[0-9]++)(?:{JVM_WS}|$)"


def leading_tokens(line: Column | str, n: int) -> Column:
    """The first ``n`` whitespace-separated tokens of ``line`` (fewer if the line is short).

    Splits at most ``n`` times after stripping leading whitespace, so a long tail
    (query strings of several KB) is never tokenised.  Elements past the last real
    token are empty strings or missing; use :func:`has_three_tokens` on the line to test validity.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(line, LEADING_WHITESPACE, "")
    return F.split(stripped, WHITESPACE_RUN, n + 1)


def token(parts: Column, i: int) -> Column:
    """Token ``i`` (0-based) of a :func:`leading_tokens` array; ``""`` when missing.

    The result is never null, so joins on a token need no inferred null filter
    (which would split the line a second time).
    """
    return F.coalesce(F.get(parts, i), F.lit(""))


def first_tab_split(line: Column | str) -> tuple[Column, Column]:
    """Key before the first tab and value after it; no tab gives the whole line and ``""``."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def tab_join(*cols: Column | str) -> Column:
    """Join fields with tabs, with nulls written as empty fields so columns never shift."""
    return F.concat_ws(
        "\t", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    )


def has_three_tokens(line: Column | str) -> Column:
    """True when ``line`` has at least three whitespace-separated tokens."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(AT_LEAST_THREE_TOKENS)


def second_token_int32(line: Column | str) -> Column:
    """The second token as an INT when it is an optional sign and ASCII digits in 32-bit range, else null."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(line, SECOND_TOKEN_IF_INTEGER, 1).try_cast("int")
