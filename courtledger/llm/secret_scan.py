"""Detect credentials by linking nearby pattern matches, using only built-in Spark functions.

On its own, a user name, short password, random string or address is harmless and far too common to
report. It becomes a finding when a complementary match occurs nearby in the same scope. Texts are
scanned within their partitions, so only match positions are shuffled, never the secrets.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.evaluation import evaluate_once
from courtledger.llm.credential_parts import (
    COMPLEMENTARY_KINDS,
    CREDENTIAL_PATTERNS,
    SCOPE_BREAK_PATTERN,
    CredentialPattern,
)
from courtledger.llm.frames import join_outputs, row_key, with_outputs
from courtledger.storage.scratch import ScratchDir, pin

ComplementaryKinds = Sequence[tuple[str, str]]

_SCOPE_BREAK_KIND = "scope break"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, linked_to: array<string>>>"
)
# UTF-32 is fixed-width, so code points can be indexed without a scan. Its decoder strips a leading
# byte-order mark, so one is prepended to each segment to preserve the segment's content.
_WIDE = "UTF-32"
_WIDTH = 4
_MARK = codecs.BOM_UTF32_BE


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    complements: ComplementaryKinds = COMPLEMENTARY_KINDS,
    scope_break: str = SCOPE_BREAK_PATTERN,
    reach: int = 256,
) -> DataFrame:
    """Add ``spans`` of ``(kind, start, end, linked_to)``, in code points with an exclusive end.

    Two matches are linked if their kinds are paired in ``complements``, no ``scope_break`` lies
    between them, and they are at most ``reach`` code points apart. Matches with the same end offset
    are one value matched by two patterns, and are not linked. ``linked_to`` lists the kinds that a
    match is linked to. Strong matches are always reported, and weak ones only if linked. Spans are
    sorted by start, then in ``parts`` order. Spans of different kinds may overlap.

    Null or empty texts have no spans, and long texts are never truncated. Ids may be null or
    duplicated, and duplicate rows get identical results. Empty input returns no rows. An existing
    ``spans`` column is overwritten; all others are preserved.
    """
    if reach < 0:
        raise ValueError("The reach is a distance, and cannot be negative.")
    key = row_key(id_col, text_col)
    kinds = [part.kind for part in parts]
    symmetric_pairs = [*complements, *((right, left) for left, right in complements)]
    kind_pairs = [
        (left, right)
        for left, right in symmetric_pairs
        if left in kinds and right in kinds
    ]
    texts = docs.select(key.alias("key"), F.make_valid_utf8(text_col).alias("text"))
    is_strong = F.col("kind").isin([part.kind for part in parts if part.strong])
    sort_key = F.struct("start", F.array_position(F.lit(kinds), F.col("kind"))).alias(
        "place"
    )
    entry = F.struct(
        sort_key, F.struct("kind", "start", "end", "linked_to").alias("span")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        match_spans = scratch.pin(
            _placed(_find_matches(texts, parts, kind_pairs, scope_break))
        )
        findings = _link_matches(match_spans, kind_pairs, reach).filter(
            is_strong | (F.size("linked_to") > 0)
        )
        spans = pin(
            findings.groupBy("key").agg(
                F.sort_array(F.collect_list(entry))["span"].alias("spans")
            )
        )
    return join_outputs(
        docs,
        key,
        spans,
        lambda row: {"spans": F.coalesce(row["spans"], F.array().cast(_SPANS_SCHEMA))},
    )


def redact_secrets(
    scanned_df: DataFrame, *, text_col: str = "text", marker: str = "[SECRET]"
) -> DataFrame:
    """Add ``redacted``: the text with ``marker`` replacing the ``spans`` from :func:`find_secrets`.

    Overlapping or adjacent spans are merged into one marker. Texts without spans, including nulls,
    are unchanged. Runtime is linear in the text length and the number of spans. Rows are processed
    independently: there is no shuffle, duplicate rows get identical results, and empty input
    returns no rows. An existing ``redacted`` column is overwritten; all others are preserved.
    """

    def build_outputs(text_with_bounds: Column) -> dict[str, Column]:
        redacted_text = F.array_join(_text_between_spans(text_with_bounds), marker)
        return {"redacted": F.coalesce(redacted_text, text_col)}

    text = F.make_valid_utf8(text_col)
    text_with_bounds = F.struct(
        F.encode(text, _WIDE).alias("text"),
        F.array_prepend(F.sort_array("spans.end"), 0).alias("ends"),
        F.array_append(F.sort_array("spans.start"), F.length(text)).alias("starts"),
    )
    return with_outputs(
        scanned_df,
        evaluate_once(F.when(F.size("spans") > 0, text_with_bounds)),
        build_outputs,
    )


def _text_between_spans(text_with_bounds: Column) -> Column:
    """Return the text from each span end to the next start, or null where spans overlap or touch.

    Starts and ends are sorted independently, so no segment falls inside a span, even a nested one.
    """

    def extract_segment(end: Column, index: Column) -> Column:
        size = text_with_bounds["starts"][index] - end
        encoded = F.substring(text_with_bounds["text"], _WIDTH * end + 1, _WIDTH * size)
        is_first_or_last = (index == 0) | (
            index == F.size(text_with_bounds["ends"]) - 1
        )
        return F.when(
            is_first_or_last | (size > 0),
            F.decode(F.concat(F.lit(_MARK), encoded), _WIDE),
        )

    return F.transform(text_with_bounds["ends"], extract_segment)


def _find_matches(
    texts: DataFrame,
    parts: Sequence[CredentialPattern],
    kind_pairs: ComplementaryKinds,
    scope_break: str,
) -> DataFrame:
    """Return ``(key, kind, number, gap, size, accepted)`` for each pattern match.

    ``gap`` is the distance from the previous match of the same kind. Weak matches and scope breaks
    are emitted only for texts that contain a complementary pair.
    """

    def extract_matches(part: CredentialPattern) -> Column:
        has_hint = _any(F.contains("text", F.lit(hint)) for hint in part.hints)
        return F.when(has_hint, F.regexp_extract_all("text", F.lit(part.pattern), 0))

    def has_match(kind: str) -> Column:
        return F.array_size(F.col("found")[kind]) > 0

    def build_match_struct(
        part: CredentialPattern, matches: Column, condition: Column
    ) -> Column:
        segments = F.arrays_zip(
            matches.alias("match"), F.split("text", part.pattern).alias("before")
        )
        return F.when(
            condition,
            F.struct(F.lit(part.kind).alias("kind"), segments.alias("pieces")),
        )

    def should_emit(part: CredentialPattern) -> Column:
        has_complement = _any(
            has_match(right) for left, right in kind_pairs if left == part.kind
        )
        return has_match(part.kind) & (F.lit(part.strong) | has_complement)

    break_pattern = CredentialPattern(_SCOPE_BREAK_KIND, scope_break)
    may_link = _any(has_match(a) & has_match(b) for a, b in kind_pairs)
    match_structs = [
        build_match_struct(part, F.col("found")[part.kind], should_emit(part))
        for part in parts
    ]
    matches_by_kind = evaluate_once(
        F.struct(*(extract_matches(part).alias(part.kind) for part in parts))
    )
    match = F.col("piece.match")
    validations = (
        F.when(F.col("kind") == part.kind, part.accepts(match)) for part in parts
    )
    return (
        texts.select("key", "text", matches_by_kind.alias("found"))
        .select(
            "key",
            F.inline(
                F.array(
                    *match_structs,
                    build_match_struct(
                        break_pattern, extract_matches(break_pattern), may_link
                    ),
                )
            ),
        )
        .select("key", "kind", F.posexplode("pieces").alias("number", "piece"))
        .filter(match.isNotNull())
        .select(
            "key",
            "kind",
            "number",
            F.length("piece.before").alias("gap"),
            F.length(match).alias("size"),
            F.coalesce(*validations, F.lit(False)).alias("accepted"),
        )
        .distinct()
    )


def _placed(matches: DataFrame) -> DataFrame:
    """Return ``(key, scope, kind, start, end)`` for accepted matches.

    Each window partition holds matches from a single text.
    """
    kind_window = Window.partitionBy("key", "kind").orderBy("number")
    text_window = Window.partitionBy("key").orderBy("start")
    return (
        matches.repartition("key")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(kind_window))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn(
            "scope", F.count_if(F.col("kind") == _SCOPE_BREAK_KIND).over(text_window)
        )
        .filter("accepted")
        .select("key", "scope", "kind", "start", "end")
    )


def _link_matches(
    match_spans: DataFrame, kind_pairs: ComplementaryKinds, reach: int
) -> DataFrame:
    """Add ``linked_to`` using an interval join within each scope.

    Matches are joined on bins of about ``reach`` code points. Matches of the same kind never
    overlap, so each bin stays small regardless of how many matches the scope contains.
    """

    def explode_bins(margin: int) -> Column:
        bounds = F.col("start") - margin, F.col("end") + margin
        return F.explode(
            F.sequence(*(F.floor(bound / (reach + 1)) for bound in bounds))
        )

    left_df = match_spans.withColumn("cell", explode_bins(reach)).alias("own")
    right_df = match_spans.withColumn("cell", explode_bins(0)).alias("other")
    is_nearby = F.expr(
        "own.key = other.key AND own.scope = other.scope AND own.cell = other.cell"
        f" AND other.start <= own.end + {reach} AND own.start <= other.end + {reach}"
        " AND own.end != other.end"
    )
    is_complementary = _any(
        (F.col("own.kind") == a) & (F.col("other.kind") == b) for a, b in kind_pairs
    )
    return (
        left_df.join(right_df, is_nearby & is_complementary, "left")
        .groupBy("own.key", "own.kind", "own.start", "own.end")
        .agg(F.sort_array(F.collect_set("other.kind")).alias("linked_to"))
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
