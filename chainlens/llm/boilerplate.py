"""Drop lines that repeat over the pages of one site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.spread import sized_broadcast
from chainlens.llm.text import replacing

#: Share of a site's pages above which a line counts as boilerplate.
RATIO = 0.1
#: Pages on which a line must stand at least, so that a site of one page keeps its text.
LEAST_PAGES = 2

_UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
_REFERENCES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none, null for null."""
    return F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def html_lines(html: Column) -> Column:
    """The visible text of a page with a line for each block element."""
    text = F.regexp_replace(F.regexp_replace(html, _UNSEEN, " "), r"[\r\n]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[^>]*>", "")
    for reference, character in _REFERENCES:
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def _lines(text: Column) -> Column:
    """Lines without outer white space and without empty ones."""
    trimmed = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")))
    return F.filter(trimmed, lambda x: x != "")


def drop_site_lines(pages: DataFrame, host: Column, text: Column, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Add ``text`` without boilerplate lines, and ``n_lines`` and ``n_dropped``.

    A line is boilerplate on a site if it stands on at least ``least_pages`` of its pages
    and on more than ``ratio`` of them; a page counts once however often it has the line.
    Null hosts form one site. Null or empty text gives an empty text.

    Lines are counted by 64-bit hash, summed before the shuffle, so a busy site or line
    is no burden. As a page has few lines, a site has at most its mean number of lines
    over ``ratio`` that pass; these go back to the pages as one array for each site.
    """
    every = [c for c in pages.columns if c.lower() not in {"text", "n_lines", "n_dropped"}]
    lines = pages.select(F.struct(*[pages[f"`{c}`"] for c in every]).alias("row"), host.alias("host"), _lines(text).alias("lines"))
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    totals = lines.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = lines.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages)
    frequent = counts.withColumnRenamed("host", "site").join(totals, F.col("site").eqNullSafe(totals["host"])).where(F.col("n") > ratio * F.col("pages"))
    common = frequent.groupBy("site").agg(F.collect_list("line").alias("common")).checkpoint()
    joined = lines.join(sized_broadcast(common, common.count()), F.col("host").eqNullSafe(F.col("site")), "left")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("common", F.xxhash64(x))))
    out = joined.select("row", "lines", kept.alias("kept"))
    return out.select("row.*", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"))
