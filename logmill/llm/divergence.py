"""How far the sources of a language differ in their words, and which words set a source apart.

A group is the documents of one language and source.  It gives each kept term a smoothed share of
its words.  Two groups differ by the sum of the differences of their shares over all kept terms.

Each group's counts are sorted arrays of term numbers and counts, cut into blocks of terms.  A task takes one
unordered pair of groups and one block: it looks the shorter array up in the longer one, prices the
terms that both have, those that one has, and, all at once, those that neither has.  So no task holds a
whole vocabulary, and a pair costs what its groups hold, not what the language knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logmill.llm.storage import stored
from logmill.session import session_conf, ship_package

#: Terms are runs of ASCII letters and of anything beyond ASCII: ``A`` to ``Z`` count as lower case, other ASCII as a space.
_AS_TERMS = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))
#: Texts are counted together up to this size.
SLICE_BYTES = 8 << 20
#: Shares are whole multiples of a billionth, plus one.
SCALE = 1_000_000_000
#: About how many terms a block has.
BLOCK_TERMS = 4096


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's terms with their occurrences and documents, a few megabytes of text at a time.

    Terms are counted as numbers: every occurrence is one of group, term and text, and sorting brings equal ones together.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        n_sources = len(sources.dictionary)
        named, groups = np.unique(langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy(), return_inverse=True)
        texts = batch.column("text").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        i = 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + SLICE_BYTES, "right")) - 1)
            seen = bytes(memoryview(texts.buffers()[2] or b"")[ends[i] : ends[j]]).translate(_AS_TERMS)
            lists = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(j - i, pa.py_buffer(ends[i : j + 1] - ends[i]), pa.py_buffer(seen)))
            terms = lists.flatten().dictionary_encode()
            n_terms, n_texts = len(terms.dictionary), j - i
            text = np.repeat(np.arange(n_texts), np.diff(lists.offsets.to_numpy()))
            found = np.sort((groups[i:j][text] * n_terms + terms.indices.to_numpy()) * n_texts + text)
            in_text = np.flatnonzero(np.diff(found, prepend=-1))
            cells = found[in_text] // n_texts
            in_group = np.flatnonzero(np.diff(cells, prepend=-1))
            group, term = np.divmod(cells[in_group], max(n_terms, 1))
            columns = {
                "lang": langs.dictionary.take(pa.array(named[group] // n_sources)),
                "source": sources.dictionary.take(pa.array(named[group] % n_sources)),
                "term": terms.dictionary.take(pa.array(term)).cast(pa.string()),
                "n": np.diff(in_text[in_group], append=len(found)),
                "docs": np.diff(in_group, append=len(in_text)),
            }
            counted = pa.table(columns)
            yield from counted.filter(pc.not_equal(counted["term"], "")).to_batches(max_chunksize=1 << 16)
            i = j


def _share(n: Column, words: Column, terms: Column, smoothing: int) -> Column:
    """``1 + floor(SCALE * (n + smoothing) / (words + smoothing * terms))``, exactly."""
    whole, rest, share = words + smoothing * terms, n + smoothing, F.lit(0).cast("long")
    for _ in range(3):  # three digits at a time, so that nothing overflows
        rest = rest * 1000
        share = share * 1000 + F.call_function("div", rest, whole)
        rest = F.pmod(rest, whole)
    return share + 1


def _shares(n: np.ndarray, whole: int, smoothing: int) -> np.ndarray:
    """The same shares, ``whole`` being a group's words and smoothing together."""
    rest, share = n + smoothing, np.zeros(len(n), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _difference(a: tuple, b: tuple, terms: int, smoothing: int) -> int:
    """The summed differences of two groups' shares over a block of ``terms`` terms.

    A group is its sorted term numbers, their counts, and its words and smoothing together.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    (ids, counts, whole), (other_ids, other_counts, other_whole) = a, b
    shares, other_shares = _shares(counts, whole, smoothing), _shares(other_counts, other_whole, smoothing)
    absent, other_absent = (_shares(np.zeros(1, np.int64), w, smoothing)[0] for w in (whole, other_whole))
    at = np.searchsorted(other_ids, ids)
    common = at < len(other_ids)
    common[common] = other_ids[at[common]] == ids[common]
    at = at[common]
    total = np.abs(shares[common] - other_shares[at]).sum() + np.abs(shares[~common] - other_absent).sum()
    total += np.abs(other_shares - absent).sum() - np.abs(other_shares[at] - absent).sum()
    neither = terms - len(ids) - len(other_ids) + len(at)
    return int(total + neither * abs(absent - other_absent))


def _compare(smoothing: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {c: batch.column(c) for c in batch.schema.names}
            groups = []
            for side in ("", "other_"):
                ids, counts = ([v.values.to_numpy() for v in rows[side + c]] for c in ("ids", "counts"))
                groups.append(list(zip(ids, counts, rows[side + "whole"].to_pylist(), strict=True)))
            values = [_difference(a, b, n, smoothing) for a, b, n in zip(*groups, rows["block_terms"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows["lang"], rows["source"], rows["other_source"], pa.array(values, pa.int64())], names=["lang", "source", "item", "value"])

    return compare


def _pair_differences(cells: DataFrame, terms: DataFrame, groups: DataFrame, smoothing: int) -> DataFrame:
    """``(lang, source, item, value)``: each group against every other source of its language."""
    listed = F.array_sort(F.collect_list(F.struct("id", "n")))
    arrays = cells.groupBy("lang", "source", "block").agg(listed.alias("cells"))
    blocks = terms.groupBy("lang", "block").agg(F.count("*").alias("block_terms"))
    # Every group takes part in every block of its language, with or without terms there.
    none = F.array().cast("array<bigint>")
    parts = groups.join(blocks, "lang", "left").join(arrays, ["lang", "source", "block"], "left")
    parts = stored(
        parts.select(
            "lang",
            "source",
            F.coalesce("block", F.lit(0)).alias("block"),
            F.coalesce("block_terms", F.lit(0)).alias("block_terms"),
            F.greatest(F.col("words") + smoothing * F.col("terms"), F.lit(1)).alias("whole"),
            F.coalesce(F.col("cells.id").cast("array<bigint>"), none).alias("ids"),
            F.coalesce("cells.n", none).alias("counts"),
        ),
        "group-blocks",
    )
    others = parts.drop("block_terms").withColumnsRenamed({c: f"other_{c}" for c in ("source", "whole", "ids", "counts")})
    pairs = parts.join(others, ["lang", "block"]).filter("source < other_source").drop("block")
    compared = pairs.mapInArrow(_compare(smoothing), "lang string, source string, item string, value long")
    with session_conf(cells.sparkSession, **{"spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20)}):
        values = stored(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair-differences")
    return values.union(values.select("lang", "item", "source", "value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language of ``docs(text, lang, source)``.

    Terms are runs of ASCII letters and characters beyond ASCII, with ``A`` to ``Z`` lower-cased.  A
    language keeps the terms that ``least_docs`` of its documents hold.  A share is
    ``1 + floor(10^9 (n + smoothing) / (N + smoothing V))``, with ``n`` the term's count in the group, ``N`` the
    group's count of all kept terms, and ``V`` their number.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling value, then by item):

    * part ``pair``: for every other source of the language, the summed differences of their shares;
    * part ``term``: the ``top_terms`` terms whose share in the group exceeds that in the whole language most.

    Nulls count as empty strings.  A group without kept terms has only pairs; where its language keeps none
    at all, their values are 0.  A language with one source has no pairs.  Every row counts, repeated
    ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")

    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs)
    sizes = known.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("long")
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    terms = known.join(sizes, "lang").select("lang", "term", "lang_n", block.alias("block"))
    # Dealt out by block, or all terms of a language would be numbered in one task.
    terms = stored(terms.repartition("lang", "block").withColumn("id", F.row_number().over(in_block)), "kept-terms")
    cells = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-counts")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_words"))
    words = cells.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = texts.select("lang", "source").distinct().join(sizes, "lang", "left").join(words, ["lang", "source"], "left")
    groups = stored(groups.fillna(0, ["terms", "lang_words", "words"]), "groups")

    own = _share(F.col("n"), F.col("words"), F.col("terms"), smoothing)
    usual = _share(F.col("lang_n"), F.col("lang_words"), F.col("terms"), smoothing)
    excess = cells.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (own - usual).alias("value"))
    parts = {"pair": (_pair_differences(cells, terms, groups, smoothing), None), "term": (excess.filter("value > 0"), top_terms)}
    ranked = []
    for part, (values, most) in parts.items():
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        rows = values.withColumn("rank", F.row_number().over(order))
        rows = rows if most is None else rows.filter(F.col("rank") <= most)
        ranked.append(rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank"))
    return ranked[0].union(ranked[1])
