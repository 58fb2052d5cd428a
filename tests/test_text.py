"""Tokenising, key/value splitting and tab joining."""

from __future__ import annotations

from pyspark.sql import functions as F

from logmill.functions.text import JVM_NON_WS, first_tab_split, leading_tokens, tab_join

# The stated whitespace set: tab, LF, VT, FF, CR, U+001C-U+001F and the Unicode space
# separators other than the no-break spaces.
WHITESPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u205f\u3000")


def test_every_bmp_character_is_classified_as_stated(spark):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c,) for c in chars], "c STRING")
    rows = df.select("c", F.col("c").rlike(f"^{JVM_NON_WS}$").alias("token_char")).collect()
    wrong = [hex(ord(r.c)) for r in rows if r.token_char == (r.c in WHITESPACE)]
    assert wrong == []


def test_leading_tokens_split_at_most_three_times(spark):
    df = spark.createDataFrame([(" a\u3000b\t\tc d e",), ("a b",)], "line STRING")
    got = [r.p for r in df.select(leading_tokens("line", 3).alias("p")).collect()]
    assert got[0][:3] == ["a", "b", "c"] and got[0][3] == "d e"
    assert got[1] == ["a", "b"]


def test_first_tab_split(spark):
    rows = [("a\tb\tc",), ("a b",), ("\tx",), ("",)]
    key, value = first_tab_split("line")
    got = [tuple(r) for r in spark.createDataFrame(rows, "line STRING").select(key, value).collect()]
    assert got == [("a", "b\tc"), ("a b", ""), ("", "x"), ("", "")]


def test_tab_join_keeps_fields_in_place_for_nulls(spark):
    df = spark.createDataFrame([("a", None, "c")], "x STRING, y INT, z STRING")
    assert df.select(tab_join("x", "y", "z").alias("v")).first().v == "a\t\tc"


def test_lines_with_byte_offsets(spark, scratch_dir):
    from logmill.sources.text import read_lines_with_offsets

    with open(f"{scratch_dir}/a.txt", "wb") as fh:
        fh.write(b"ab\r\ncd\n\nef")
    got = [tuple(r) for r in read_lines_with_offsets(spark, f"{scratch_dir}/a.txt").orderBy("offset").collect()]
    assert got == [(0, "ab"), (4, "cd"), (7, ""), (8, "ef")]
