"""Split reports into numbered pages, whether they were read whole or in chunks.

A chunk's starting page, line offset and page phase depend on the chunks before it. Each chunk
is therefore first reduced to one small row of page break and line counts, and running totals over
those rows give every chunk its starting position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.schemas import PLAYOFFS, REGULAR
from courtledger.sources import layouts
from courtledger.sources.text_files import CHUNK_NO
from courtledger.storage.scratch import pin

PAGE_BREAK = "\n\n\n\n"
_CHUNK_KEYS = ["file_path", CHUNK_NO]


def split_texts_into_pages(reports: DataFrame, has_title: bool) -> DataFrame:
    """Split ``raw_text`` into ``(page_no, page, phase)``. Blank pages are counted but dropped."""
    pages = F.split(_normalize_text(F.col("raw_text"), F.lit(has_title)), PAGE_BREAK)
    return (
        numbered(reports, pages, "page")
        .drop("raw_text")
        .filter(F.col("page").rlike(r"\S"))
        .withColumn("phase", _detect_phase(F.col("page")))
    )


def split_chunks_into_pages(chunks: DataFrame, has_title: bool) -> DataFrame:
    """Like :func:`split_texts_into_pages`, but a page produces one row per chunk that it spans.

    ``lines_before`` is the row's line offset within its page.
    """
    text = _normalize_text(
        F.make_valid_utf8("raw_text"), F.lit(has_title) & (F.col(CHUNK_NO) == 1)
    )
    # A run of newlines can span chunks, so leading and trailing ones are trimmed and only counted.
    trimmed = (
        chunks.withColumn("raw_text", text)
        .withColumn("body", F.btrim("raw_text", F.lit("\n")))
        .withColumn("parts", F.split("body", PAGE_BREAK))
    )
    with_offsets = trimmed.join(
        pin(_starts(_chunk_boundary_stats(trimmed))), _CHUNK_KEYS
    )
    is_first_part = F.col("page_no") == 1
    return (
        numbered(with_offsets, F.col("parts"), "page")
        .filter(F.col("page").rlike(r"\S"))
        .select(
            *(name for name in chunks.columns if name not in ("raw_text", CHUNK_NO)),
            F.expr("int(first_page + page_no - 1) AS page_no"),
            "page",
            F.when(is_first_part, F.col("open_phase"))
            .otherwise(_detect_phase(F.col("page")))
            .alias("phase"),
            F.when(is_first_part, F.col("open_lines"))
            .otherwise(0)
            .cast("int")
            .alias("lines_before"),
        )
    )


def numbered(df: DataFrame, values: Column, name: str) -> DataFrame:
    """Explode ``values`` into the column ``name``, with a 1-based index in ``<name>_no``."""
    exploded = df.select("*", F.posexplode(values).alias(f"{name}_no", name))
    return exploded.withColumn(f"{name}_no", F.col(f"{name}_no") + 1)


def _chunk_boundary_stats(trimmed: DataFrame) -> DataFrame:
    """Summarize each chunk's surrounding newlines, page ``breaks``, and first and last parts."""

    def summarize_part(index: int) -> Column:
        part = F.element_at("parts", index)
        newline_count = F.octet_length(part) - F.octet_length(
            F.replace(part, F.lit("\n"))
        )
        phase = F.when(part.rlike(r"\S"), _detect_phase(part))
        return F.struct(newline_count.alias("feeds"), phase.alias("phase"))

    chunk_bytes = F.octet_length("raw_text")
    return trimmed.select(
        *_CHUNK_KEYS,
        (F.col("body") != "").alias("has_body"),
        (chunk_bytes - F.octet_length(F.ltrim("raw_text", F.lit("\n")))).alias(
            "leading"
        ),
        (chunk_bytes - F.octet_length("body")).alias("around"),
        (F.size("parts") - 1).alias("breaks"),
        summarize_part(1).alias("head"),
        summarize_part(-1).alias("tail"),
    )


def _starts(boundary_stats: DataFrame) -> DataFrame:
    """Compute each chunk's ``first_page``, its ``open_phase`` and line offset (``open_lines``)."""
    file_window = Window.partitionBy("file_path").orderBy(CHUNK_NO)
    break_length = len(PAGE_BREAK)
    page_window = Window.partitionBy("file_path", "first_page").orderBy(CHUNK_NO)
    # A chunk's first part follows any leftover newlines in the gap; its last follows a page break.
    boundary_parts_sql = (
        f"stack(2, true, last_page - breaks, gap % {break_length}, head,"
        " false, last_page, 0L, IF(breaks > 0, tail, NULL)) AS (is_head, first_page, lead_in, part)"
    )
    cumulative_lines = F.sum(F.col("lead_in") + F.col("part.feeds")).over(page_window)
    return (
        boundary_stats.withColumn(
            "fed",
            F.sum("around").over(file_window) - F.col("around") + F.col("leading"),
        )
        .filter("has_body")
        .withColumn("gap", F.col("fed") - F.lag("fed", default=0).over(file_window))
        .withColumn(
            "last_page",
            1 + F.sum(F.expr(f"gap DIV {break_length} + breaks")).over(file_window),
        )
        .selectExpr(*_CHUNK_KEYS, boundary_parts_sql)
        .filter("part IS NOT NULL")
        .withColumn("open_lines", cumulative_lines - F.col("part.feeds"))
        .withColumn(
            "open_phase", F.first("part.phase", ignorenulls=True).over(page_window)
        )
        .filter("is_head")
        .select(*_CHUNK_KEYS, "first_page", "open_lines", "open_phase")
    )


def _normalize_text(text: Column, has_title: Column) -> Column:
    text = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    return F.when(has_title, F.regexp_replace(text, r"\A[^\n]*+\n?", "")).otherwise(
        text
    )


def _detect_phase(page: Column) -> Column:
    return F.when(page.rlike(rf"\A\s*+{layouts.PLAYOFF_BANNER}"), PLAYOFFS).otherwise(
        REGULAR
    )
