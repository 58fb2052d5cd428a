"""Reports on the web sites of the exported page table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.ranking import link_ranks
from logmill.plans.common import store_result
from logmill.plans.exports import latest_page_cells
from logmill.session import run_dir


def _site(address: Column) -> Column:
    """The bytes before the first slash, or all of them."""
    return F.substring_index(address.cast("string"), "/", 1).cast("binary")


def site_links(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sites(id)`` and ``links(source, target, n)`` of pages with these visible ``cells``.

    Every value of family ``l`` is a link to the site before its first slash.  A page's site stands before the first slash
    of its key.  Keys may start with a salt byte: if no link names that site, but one names the site without
    its first byte, the page belongs to the latter.
    """
    key = F.col("row_key")
    target = F.when(F.col("family") == F.lit(b"l"), _site(F.coalesce("value", F.lit(b""))))
    plain = F.expr("substring(row_key, 2)")
    # The other cells only tell which pages there are; their count isn't used.
    counted = cells.groupBy(_site(key).alias("whole"), _site(plain).alias("unsalted"), target.alias("target")).count()
    counted = store_result(counted, f"{run_dir(cells.sparkSession, 'site_links')}/links")

    named = counted.filter("target is not null").select("target").distinct()
    pages = counted.select("whole", "unsalted").distinct()
    pages = pages.join(named.select(F.col("target").alias("whole"), F.lit(True).alias("known")), "whole", "left")
    pages = pages.join(named.select(F.col("target").alias("unsalted"), F.lit(True).alias("salted")), "unsalted", "left")
    own = F.when(F.col("known").isNull() & F.col("salted"), F.col("unsalted")).otherwise(F.col("whole"))
    pages = pages.select("whole", "unsalted", own.alias("source"))
    links = counted.filter("target is not null").join(pages, ["whole", "unsalted"]).select("source", "target", F.col("count").alias("n"))
    return pages.select(F.col("source").alias("id")).union(named).distinct(), links


def site_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the web sites by the links between them: ``site, n_links, rank``, one row for each site of a page or link."""
    sites, links = site_links(latest_page_cells(spark, tables_dir))
    return link_ranks(sites, links).withColumnRenamed("id", "site")
