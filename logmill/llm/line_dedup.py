"""Removal of lines that repeat an earlier line of the corpus, up to one changed word.

A deletion-neighbourhood join finds the repeats.  Two lines lie within one edit (a word inserted,
dropped or replaced) exactly if, at one place, deleting at most one word from each leaves the same words.
So every line yields a key for each place, with the word there and without it, and lines meet where keys
are equal.  A key adds up hashes of the words before its place, counted from the start, and of those after it,
counted from the end, so running sums give all keys of a line at once, in time that
grows with the line's length.

Most lines have no such partner.  They are set aside first: within one edit, two lines share the
first or the last half of their words, so only lines that share a half emit variants.  Groups with a
common key are reduced to their earliest line, never expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logmill.llm.storage import stored
from logmill.operators.joins import checked_broadcast

_PLACE = "struct<doc_id:bigint,text_hash:bigint,line_no:int>"


def _words(line: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(line, r"[\t\x0B\f\r ]+", " ")), " ")


def _hashes(*values: Column) -> list[Column]:
    """128 bits in two columns; the second hash starts from another seed."""
    return [F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2")]


def _half_keys(words: Column, n: Column) -> Column:
    """Keys of which lines within one edit share one at least: halves by the shorter line's length."""
    keys = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(F.lit(0), length, F.slice(words, F.lit(1), half)))
        keys.append(F.xxhash64(F.lit(1), length, F.slice(words, n - half + 1, half)))
    return F.array(*keys)


def _variants(words: DataFrame) -> DataFrame:
    """``(at, place, length, sum)``: every line with and without the word at each place.

    Sums are exclusive ors, so the words after a place are those of the line less those up to it.
    """
    n = F.size("words")
    placed = words.select("at", n.alias("n"), F.posexplode(F.concat("words", F.array(F.lit("")))).alias("place", "word"))
    placed = placed.withColumn("own", F.xxhash64(F.lit(0), F.col("word"), F.col("n") - F.col("place")))
    line = Window.partitionBy("at")
    earlier = line.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before, passed = F.bit_xor(F.xxhash64("word", "place")).over(earlier), F.bit_xor("own").over(earlier)
    rest = F.coalesce(before, F.lit(0)).bitwiseXOR(F.coalesce(passed, F.lit(0)))
    rest = rest.bitwiseXOR(F.bit_xor("own").over(line)).bitwiseXOR(F.col("own"))
    summed = placed.select("at", "n", "place", rest.alias("rest"), "own")
    whole = F.struct(F.col("n").alias("length"), F.col("rest").bitwiseXOR(F.col("own")).alias("sum"))
    without = F.struct((F.col("n") - 1).alias("length"), F.col("rest").alias("sum"))
    # The last place stands for the end of the line: a word may be missing there, but none can go.
    both = F.when(F.col("place") < F.col("n"), F.array(whole, without)).otherwise(F.array(whole))
    return summed.select("at", "place", F.inline(both))


def _within_one_edit(a: str, b: str) -> Column:
    """Whether common first words and common last words leave at most one word of either line."""

    def common(x, y):
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v == w), F.lit(False))
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1)

    longer = F.greatest(F.size(a), F.size(b))
    shared = common(F.col(a), F.col(b)) + common(F.reverse(a), F.reverse(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (shared >= longer - 1)


def _near_repeats(lines: DataFrame, texts: DataFrame, first: DataFrame) -> DataFrame:
    """Hashes of the different lines that have an earlier line within one edit."""
    keyed = lines.filter("keys is not null").select("h1", "h2", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).filter("low < high").select("key")
    candidates = keyed.join(shared, "key").select("h1", "h2").distinct().join(first, ["h1", "h2"])
    candidates, _ = checked_broadcast(stored(candidates.select("h1", "h2", "first.*"), "lines-to-compare"))
    words = stored(
        texts.join(candidates, ["doc_id", "text_hash", "line_no"])
        .select("h1", "h2", F.struct("doc_id", "text_hash", "line_no").cast(_PLACE).alias("at"), _words(F.col("line")).alias("words"))
        .distinct(),
        "compared-lines",
    )

    variants = _variants(words)
    # All lines with a common key are within one edit of each other, so the earliest speaks for them.
    key = ["length", "place", "sum"]
    shared = variants.groupBy(*key).agg(F.min("at").alias("partner"), F.max("at").alias("last")).filter("partner < last")
    found = variants.join(shared.drop("last"), key).filter("partner < at").select("at", "partner").distinct()
    earlier = words.select(F.col("at").alias("partner"), F.col("words").alias("earlier_words"))
    return (
        found.join(words, "at").join(earlier, "partner").filter(_within_one_edit("words", "earlier_words")).select("h1", "h2").distinct()
    )


def drop_repeated_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` with every line removed from ``text`` that repeats an earlier line.

    Lines are parted by line feeds and compared by their words; whitespace around and between
    words does not count.  A line goes if an earlier line has the same words or, where both
    have ``least_words`` words or more, differs in one word.  Earlier means a smaller
    ``doc_id``, then an earlier place in the text.  Lines without words stay.

    All columns come back, and after them ``n_lines`` and ``n_removed`` (columns of those names
    in ``docs`` are replaced).  A null text stays null, with 0 lines.  A null ``doc_id`` comes
    before all others.  Rows with the same ``doc_id`` and text count as one document: they
    come back alike.
    """
    docs = docs.drop("n_lines", "n_removed")
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    texts = text.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    n = F.size("words")
    lines = stored(
        texts.withColumn("words", _words(F.col("line"))).select(
            "doc_id",
            "text_hash",
            "line_no",
            *_hashes(F.col("words")),
            (F.col("words") != F.array(F.lit(""))).alias("has_words"),
            F.when(n >= least_words, _half_keys(F.col("words"), n)).alias("keys"),
        ),
        "lines",
    )
    place = F.struct("doc_id", "text_hash", "line_no").cast(_PLACE)
    first = stored(lines.filter("has_words").groupBy("h1", "h2").agg(F.min(place).alias("first")), "first-lines")
    near = _near_repeats(lines, texts, first).withColumn("near", F.lit(True))
    judged = lines.join(first.join(near, ["h1", "h2"], "left"), ["h1", "h2"], "left")
    keep = ~F.col("has_words") | (F.col("near").isNull() & (place == F.col("first")))
    flags = judged.select("doc_id", "text_hash", F.struct("line_no", keep.alias("keep")).alias("line")).distinct()
    kept = flags.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list("line")).getField("keep").alias("keep"))
    changed, _ = checked_broadcast(stored(kept.filter(F.exists("keep", lambda k: ~k)), "changed-texts"))

    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("h"))
    both = packed.join(changed, (F.col("h") == F.col("text_hash")) & F.col("doc.doc_id").eqNullSafe(F.col("doc_id")), "left")
    parts = F.split("doc.text", "\n")
    left = F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.filter(parts, lambda _, i: F.get(F.col("keep"), i)), "\n")
    )
    removed = F.coalesce(F.size(F.filter("keep", lambda k: ~k)), F.lit(0))
    return both.select(
        *[left.alias("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        removed.alias("n_removed"),
    )
