"""Drop the lines that a site repeats across its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import broadcast_if_bounded, stored


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_site_boilerplate(docs: DataFrame, site: str = "source", language: str | None = None, max_share: float = 0.02, min_pages: int = 4) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A line is boilerplate where it stands on at least ``min_pages`` of its site's
    pages and on more than ``max_share`` of them. With a ``language`` column, each
    language of a site counts as a site, since templates are translated. Pages with
    the same text count as one page, so a much-copied article is not mistaken for a
    template. Lines are compared without surrounding blanks; blank lines always stay.

    No row is dropped: a page of boilerplate alone keeps an empty text. NULL texts
    stay NULL with 0 lines. Rows without a site form one site. Repeated rows stay.
    """
    docs = docs.drop("n_lines", "n_dropped", "_lines", "_boilerplate")
    lines = F.split("text", "\n")
    keys = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _line_key))
    place = F.struct(F.col(site).cast("string").alias("site"), (F.col(language) if language else F.lit(None)).cast("string").alias("language"))
    pages = docs.where(F.col("text").isNotNull()).select(place.alias("_site"), F.xxhash64("text").alias("_page"), keys.alias("_keys"))
    totals = pages.select("_site", "_page").distinct().groupBy("_site").agg(F.count("*").alias("_pages"))
    found = pages.select("_site", "_page", F.explode("_keys").alias("_line")).distinct().groupBy("_site", "_line").agg(F.count("*").alias("_found")).where(F.col("_found") >= min_pages)
    # a site has at most (its lines per page) / max_share such lines
    frequent = found.alias("f").join(totals.alias("t"), F.col("f._site").eqNullSafe(F.col("t._site"))).where(F.col("_found") > max_share * F.col("_pages"))
    boilerplate = stored(frequent.groupBy("f._site").agg(F.collect_list("_line").alias("_boilerplate")), "boilerplate")
    known = broadcast_if_bounded(boilerplate, F.octet_length(F.concat_ws("", "_site.site", "_site.language")) + 8 * F.size("_boilerplate") + 16)

    kept = F.filter("_lines", lambda x: (F.trim(x) == "") | ~F.array_contains("_boilerplate", _line_key(x)))
    marked = docs.join(known, place.eqNullSafe(F.col("_site")), "left").withColumn("_lines", lines)
    cleaned = marked.withColumn("_lines_kept", F.when(F.col("_boilerplate").isNull(), F.col("_lines")).otherwise(kept))
    return cleaned.select(
        *(F.when(F.size("_lines_kept") < F.size("_lines"), F.array_join("_lines_kept", "\n")).otherwise(F.col("text")).alias("text") if c == "text" else docs[c] for c in docs.columns),
        F.coalesce(F.array_size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("_lines") - F.array_size("_lines_kept"), F.lit(0)).alias("n_dropped"),
    )
