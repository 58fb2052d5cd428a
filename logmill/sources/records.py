"""Typed user and activity records parsed from landed text lines.

Input is any DataFrame of lines with ``file``, ``line_no`` and ``line``
columns (the landed tables, or :func:`logmill.sources.text.read_lines`).
Parsing is a pair of built-in expressions; every input row yields either a
record or a quarantine row with a reason, never both and never neither.

* user record: ``name age state`` - the age an optional sign and ASCII
  digits within the signed 32-bit range;
* activity record: ``name event ip_address`` - the address is not checked.

Further tokens are ignored.  Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import has_three_tokens, leading_tokens, second_token_int32, token

USER_COLUMNS = ["name", "age", "state"]
ACTIVITY_COLUMNS = ["name", "event", "ip_address"]

REASON_TOO_FEW_FIELDS = "too few fields"
REASON_BAD_AGE = "bad age"


def _user_reason(line: Column) -> Column:
    return (
        F.when(~has_three_tokens(line), F.lit(REASON_TOO_FEW_FIELDS))
        .when(second_token_int32(line).isNull(), F.lit(REASON_BAD_AGE))
        .otherwise(F.lit(None).cast("string"))
    )


def _activity_reason(line: Column) -> Column:
    return F.when(~has_three_tokens(line), F.lit(REASON_TOO_FEW_FIELDS)).otherwise(F.lit(None).cast("string"))


def with_user_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``name, age, state`` and ``reason`` (null when the line is a valid user record).

    Validity is decided by anchored tests on the raw line; the tokens are split out
    once, in a later projection, so a filter on ``reason`` never repeats the split.
    """
    return (
        lines.withColumn("reason", _user_reason(F.col(line_col)))
        .withColumn("_parts", leading_tokens(line_col, 3))
        .withColumn("name", token(F.col("_parts"), 0))
        .withColumn("age", token(F.col("_parts"), 1).try_cast("int"))
        .withColumn("state", token(F.col("_parts"), 2))
        .drop("_parts")
    )


def with_activity_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``name, event, ip_address`` and ``reason`` (null for a valid activity record)."""
    return (
        lines.withColumn("reason", _activity_reason(F.col(line_col)))
        .withColumn("_parts", leading_tokens(line_col, 3))
        .withColumn("name", token(F.col("_parts"), 0))
        .withColumn("event", token(F.col("_parts"), 1))
        .withColumn("ip_address", token(F.col("_parts"), 2))
        .drop("_parts")
    )


def _valid(parsed: DataFrame, keep: list[str], strict: bool, kind: str) -> DataFrame:
    ok = F.col("reason").isNull()
    if strict:
        # The check sits in a filter so that it runs even when no parsed column is used.
        ok = F.when(
            ok,
            F.lit(True),
        ).otherwise(
            F.raise_error(F.concat(F.lit(f"invalid {kind} line: "), F.col("reason"), F.lit(": "), F.col("line")))
        )
    return parsed.filter(ok).select(*keep)


def _quarantine(parsed: DataFrame, key_cols: list[str]) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*key_cols, "line", "reason")


def parse_user_lines(
    lines: DataFrame, keep: list[str] | None = None, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (valid user records, quarantine).

    ``keep`` lists the output columns (default: every input column but ``line``,
    then ``name, age, state``).  With ``strict`` the valid side fails the job on
    the first invalid line instead of skipping it.
    """
    parsed = with_user_fields(lines)
    base = [c for c in lines.columns if c != "line"]
    keep = keep or base + USER_COLUMNS
    return _valid(parsed, keep, strict, "user"), _quarantine(parsed, base)


def parse_activity_lines(
    lines: DataFrame, keep: list[str] | None = None, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (valid activity records, quarantine); see :func:`parse_user_lines`."""
    parsed = with_activity_fields(lines)
    base = [c for c in lines.columns if c != "line"]
    keep = keep or base + ACTIVITY_COLUMNS
    return _valid(parsed, keep, strict, "activity"), _quarantine(parsed, base)


def user_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid user records only."""
    return parse_user_lines(lines, keep)[0]


def activity_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid activity records only."""
    return parse_activity_lines(lines, keep)[0]


def read_users(spark: SparkSession, paths: str | Sequence[str], strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid user records ``file, name, age, state``; quarantine) from user text files."""
    from logmill.sources.text import read_lines

    return parse_user_lines(read_lines(spark, paths), strict=strict)


def read_user_logs(
    spark: SparkSession, paths: str | Sequence[str], strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(valid activity records ``file, name, event, ip_address``; quarantine) from log text files."""
    from logmill.sources.text import read_lines

    return parse_activity_lines(read_lines(spark, paths), strict=strict)


def key_lines(lines: DataFrame, field: int = 0, line_col: str = "line", key_col: str = "key") -> DataFrame:
    """Add ``key``, whitespace token ``field`` (0-based) of each line; the line stays verbatim.

    Lines with fewer tokens get an empty key.  Validate first (``parse_*_lines``) when
    malformed lines must be set aside.
    """
    return lines.withColumn(key_col, token(leading_tokens(line_col, field + 1), field))


def filter_equals_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` under simple Unicode case folding (no trimming)."""
    return df.filter(equals_ignore_case(column, value))


def equals_ignore_case(column: str, value: str) -> Column:
    """Whether ``column`` is ``value`` up to the case of each character, so ``K\u017f`` equals ``ks``."""
    quoted = value.replace("\\E", "\\E\\\\E\\Q")
    return F.rlike(F.col(column), F.lit(rf"(?iu)\A\Q{quoted}\E\z"))
