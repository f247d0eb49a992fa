"""Parse reports into pages, lines and typed rows. Reports that are read whole need no shuffle.

Every step preserves the columns that identify the report.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.evaluation import evaluate_once
from courtledger.schemas import PLAYOFFS, REGULAR
from courtledger.sources import layouts
from courtledger.sources.layouts import Layout
from courtledger.sources.report_pages import (
    numbered,
    split_chunks_into_pages,
    split_texts_into_pages,
)
from courtledger.sources.text_files import split_whole_and_chunked


@dataclass(frozen=True)
class Feed:
    """A report type: its layout for each phase, and the columns that define arrival order."""

    name: str
    regular: Layout
    playoffs: Layout
    arrival: tuple[str, ...] = ("received_at", "file_id")
    has_title: bool = False

    @property
    def line_order(self) -> tuple[str, ...]:
        """The sort key that orders all lines in the feed."""
        return (*self.arrival, "page_no", "line_no")

    def by_phase(self, build_expr: Callable[[Layout], Column]) -> Column:
        """Apply ``build_expr`` to the layout that matches each line's phase."""
        if self.regular is self.playoffs:
            return build_expr(self.regular)
        in_playoffs = F.col("phase") == PLAYOFFS
        return F.when(in_playoffs, build_expr(self.playoffs)).otherwise(
            build_expr(self.regular)
        )


NIGHTLY = Feed("nightly", layouts.NIGHTLY, layouts.NIGHTLY)
TOTALS = Feed("totals", layouts.SEASON_TOTALS, layouts.PLAYOFF_TOTALS)
# Manually saved nightly reports, each with a title line. Their timestamps do not indicate order.
ARCHIVE = Feed(
    "archive", layouts.NIGHTLY, layouts.NIGHTLY, arrival=("file_id",), has_title=True
)


def pages(reports: DataFrame, feed: Feed) -> DataFrame:
    """Split ``raw_text`` into ``(page_no, page, phase, lines_before)``.

    Blank pages are counted but dropped. A page of a chunked report may span several rows, where
    ``lines_before`` is each row's line offset within the page.
    """
    whole_files, chunks = split_whole_and_chunked(reports)
    pages_df = split_texts_into_pages(whole_files, feed.has_title).withColumn(
        "lines_before", F.lit(0)
    )
    return (
        pages_df
        if chunks is None
        else pages_df.unionByName(split_chunks_into_pages(chunks, feed.has_title))
    )


def data_lines(reports: DataFrame, feed: Feed) -> DataFrame:
    """Extract the lines that contain statistics, as ``(page_no, phase, line_no, line, reason)``.

    ``reason`` is the rejection reason, or null for a valid line.
    """
    return (
        _explode_lines(reports, feed)
        .filter(_is_data_line())
        .withColumn("reason", feed.by_phase(Layout.reject_reason))
        .drop("figures")
    )


def accepted(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the valid data lines into the layout's typed fields."""
    metadata_columns = [
        name for name in lines.columns if name not in ("line", "reason", "file_path")
    ]
    valid_lines = lines.filter("reason IS NULL").withColumn("figures", layout.figures())
    return valid_lines.selectExpr(*metadata_columns, *layout.values())


def rejected_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid data lines with their source location and rejection reason."""
    return lines.filter("reason IS NOT NULL").select(
        F.lit(feed.name).alias("feed"),
        F.col("file_id").alias("source_id"),
        "page_no",
        "line_no",
        "phase",
        "line",
        "reason",
        "file_path",
    )


def box_score_lines(lines: DataFrame) -> DataFrame:
    """Parse player-game rows from the data lines of nightly or archived reports."""
    return accepted(lines, layouts.NIGHTLY)


def season_total_lines(lines: DataFrame) -> DataFrame:
    """Parse regular-season totals from the data lines of cumulative reports."""
    return accepted(lines.filter(F.col("phase") == REGULAR), layouts.SEASON_TOTALS)


def playoff_total_lines(lines: DataFrame) -> DataFrame:
    """Parse playoff totals from the data lines of cumulative reports."""
    return accepted(lines.filter(F.col("phase") == PLAYOFFS), layouts.PLAYOFF_TOTALS)


def page_index(reports: DataFrame, feed: Feed) -> DataFrame:
    """Count the total and accepted data lines on each non-blank page."""
    is_valid = feed.by_phase(Layout.reject_reason).isNull()
    return (
        _explode_lines(reports, feed)
        .withColumns(
            {"feed": F.lit(feed.name), "is_sound": F.when(_is_data_line(), is_valid)}
        )
        .groupBy("feed", "file_id", "league_id", "page_no", "phase")
        .agg(
            F.count("is_sound").alias("data_lines"),
            F.count_if("is_sound").alias("accepted_lines"),
        )
    )


def _explode_lines(reports: DataFrame, feed: Feed) -> DataFrame:
    return (
        numbered(pages(reports, feed), F.split("page", "\n"), "line")
        .withColumn("line_no", F.col("line_no") + F.col("lines_before"))
        .drop("page", "lines_before")
        .withColumn("figures", evaluate_once(feed.by_phase(Layout.figures)))
    )


def _is_data_line() -> Column:
    """Check that a line is not a banner and has a standalone integer in its ``figures``."""
    return ~F.col("line").contains(layouts.BANNER) & F.col("figures").rlike(
        r"(?<!\S)\d+(?!\S)"
    )
