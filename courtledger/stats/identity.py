"""Entity resolution: link player names in reports to roster ids.

Matching is case- and accent-insensitive and considers only active players. If several share a
name, the lowest id is used. The roster is deduplicated by name before any join to prevent fan-out.
It grows with the number of leagues, so it is broadcast only if Spark finds it small enough.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions import names
from courtledger.operators.fuzzy import fuzzy_match
from courtledger.operators.graph import connected_components, with_component
from courtledger.operators.keyed import first_per_key, join_lookup, with_min_as_of
from courtledger.storage.cells import CELL, CellPartitioner
from courtledger.storage.scratch import pin

UNMATCHED_ID = -1

Linker = Callable[[DataFrame, DataFrame], DataFrame]

_NAME_KEYS = ("last_key", "first_key")


def active_players(roster: DataFrame) -> DataFrame:
    """Filter the roster to active players, the only ones eligible for linking."""
    return roster.filter("is_active")


def with_name_words(rows: DataFrame, name: str = "player_name") -> DataFrame:
    """Add ``last_word`` and ``first_word``, the columns :func:`link_by_name` matches on."""
    return rows.withColumns(
        {"last_word": names.last_word(name), "first_word": names.first_word(name)}
    )


def with_name_key(rows: DataFrame) -> DataFrame:
    """Add ``name_key``, the normalized name words that :func:`link_by_name` matches on.

    The key is null if either word is missing.
    """
    return _with_line_keys(rows).select(*rows.columns, _name_key())


def roster_name_keys(players: DataFrame) -> DataFrame:
    """Return the ``name_key`` that would match each roster row, including inactive players."""
    return _with_roster_keys(players).select(_name_key())


def link_by_name(
    rows: DataFrame, roster: DataFrame, name: str = "player_name"
) -> DataFrame:
    """Add ``player_id`` by matching the name's first two words to the roster's last and first name.

    Unmatched rows get -1. Multi-word surnames do not match; use :func:`link_with_fallback`.
    """
    column_mapping = {"last_name": "last_word", "first_name": "first_word"}
    linked = _with_min_matching_id(
        with_name_words(rows, name), roster, column_mapping, "player_id"
    )
    return linked.withColumn("player_id", F.coalesce("player_id", F.lit(UNMATCHED_ID)))


def link_with_fallback(
    rows: DataFrame, roster: DataFrame, name: str = "player_name"
) -> DataFrame:
    """Add ``display_name``, ``player_id`` and ``matched_by``.

    Match the display name to the roster's full name, then fall back to matching the first given
    name and the whole surname to the roster's first and last name.
    """
    parsed = rows.withColumns(
        {
            "display_name": names.display_name(name),
            "_surname": F.when(names.is_well_formed(name), names.comma_field(name, 1)),
            "_given": F.get(names.given_names(name), 0),
        }
    )
    linked = _with_min_matching_id(
        parsed, roster, {"full_name": "display_name"}, "_by_full_name"
    )
    fallback_mapping = {"last_name": "_surname", "first_name": "_given"}
    return _with_min_matching_id(
        linked, roster, fallback_mapping, "_by_parts"
    ).selectExpr(
        *rows.columns,
        "display_name",
        f"coalesce(_by_full_name, _by_parts, {UNMATCHED_ID}) AS player_id",
        "CASE WHEN _by_full_name IS NOT NULL THEN 'full_name'"
        " WHEN _by_parts IS NOT NULL THEN 'first_last' ELSE 'none' END AS matched_by",
    )


def row_id() -> Column:
    """Concatenate the game date, formatted as ``yyyyMMdd``, and the player id.

    This is not a unique key: all unmatched players on the same date share a value.
    """
    return F.expr("concat(replace(string(game_date), '-', ''), string(player_id))")


def link_lines(
    lines: DataFrame, roster: DataFrame, by_name: Linker = link_by_name
) -> DataFrame:
    """Link box-score lines to the roster using ``by_name`` and add ``row_id``."""
    return by_name(lines, roster).withColumn("row_id", row_id())


def make_cell_linker(cells: CellPartitioner, lines: DataFrame) -> Linker:
    """Build a :func:`link_by_name` equivalent for rows of ``lines`` partitioned by ``cells``.

    Only the distinct player names are joined to the roster.
    """

    def link(partitioned_lines: DataFrame, roster: DataFrame) -> DataFrame:
        cells_by_name = (
            cells.mark(lines)
            .groupBy("player_name")
            .agg(F.collect_set(CELL).alias(CELL))
        )
        linked_names = link_by_name(cells_by_name, roster)
        cell_lookup = linked_names.select(
            "player_name", "player_id", F.explode(CELL).alias(CELL)
        )
        return cells.join(partitioned_lines, cell_lookup, ["player_name"], "left")

    return link


def link_lines_as_of_and_current(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Link as in :func:`link_lines` and add ``loaded_player_id``, the match as of ``received_at``.

    Both inputs need a ``received_at`` column. Roster rows where it is null are valid at any time.
    """
    roster_history = _with_roster_keys(active_players(roster)).selectExpr(
        *_NAME_KEYS, "id AS loaded_player_id", "received_at AS since"
    )
    linked = with_min_as_of(
        _with_line_keys(lines),
        roster_history,
        _NAME_KEYS,
        "loaded_player_id",
        "received_at",
        "player_id",
    )
    return linked.fillna(UNMATCHED_ID, ["loaded_player_id", "player_id"]).withColumn(
        "row_id", row_id()
    )


def name_lookup(box_scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Build a lookup table of distinct box-score names using :func:`link_with_fallback`."""
    return link_with_fallback(
        box_scores.select("player_name").dropna().distinct(), roster
    )


def unmatched_names(box_scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the names that :func:`link_by_name` cannot match, with a reason and line count."""
    name_stats = (
        box_scores.dropna(subset="player_name")
        .groupBy("player_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("team").alias("team_count"),
            F.min("game_date").alias("first_game"),
            F.max("game_date").alias("last_game"),
        )
    )
    roster_status = (
        _with_roster_keys(roster)
        .groupBy(*_NAME_KEYS)
        .agg(F.expr("any(is_active <=> true) active"))
    )
    return (
        join_lookup(_with_line_keys(name_stats), roster_status, _NAME_KEYS)
        .filter("active IS NOT TRUE")
        .selectExpr(
            "player_name",
            "CASE WHEN last_word IS NULL OR first_word IS NULL THEN 'bad_name'"
            " WHEN active IS NULL THEN 'absent' ELSE 'inactive' END AS reason",
            "line_count",
            "team_count",
            "first_game",
            "last_game",
        )
    )


def name_conflicts(box_scores: DataFrame, roster: DataFrame) -> DataFrame:
    """Return names shared by several active players, with the chosen id and affected line count."""
    ambiguous_names = (
        _with_roster_keys(active_players(roster))
        .groupBy(*_NAME_KEYS)
        .agg(
            F.sort_array(F.collect_set("id")).alias("player_ids"),
            F.min("id").alias("chosen_id"),
        )
        .filter(F.size("player_ids") > 1)
    )
    line_counts = (
        _with_line_keys(box_scores.groupBy("player_name").count())
        .groupBy(*_NAME_KEYS)
        .agg(F.sum("count").alias("line_count"))
    )
    return ambiguous_names.join(line_counts, list(_NAME_KEYS), "left").fillna(
        0, "line_count"
    )


def suggest_matches(
    box_scores: DataFrame, roster: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest active player within ``max_distance`` edits for each unmatched name."""
    unmatched = pin(
        name_lookup(box_scores, roster)
        .filter("matched_by = 'none' AND display_name IS NOT NULL")
        .select(
            "player_name", names.fold_case_and_accents("display_name").alias("text")
        )
    )
    named_players = active_players(roster).dropna(subset="full_name")
    candidates = pin(
        named_players.select(
            names.fold_case_and_accents("full_name").alias("text"), "id"
        ).distinct()
    )
    matches_by_distance = (
        fuzzy_match(unmatched, candidates, max_distance)
        .join(candidates.withColumnRenamed("text", "match"), "match")
        .groupBy("text", "distance")
        .agg(
            F.min("id").alias("suggested_id"),
            F.count_distinct("id").alias("candidate_count"),
        )
    )
    best_matches = first_per_key(matches_by_distance, ["text"], ["distance"])
    return (
        join_lookup(unmatched, best_matches, ["text"])
        .select("player_name", "suggested_id", "distance", "candidate_count")
        .fillna(0, "candidate_count")
    )


def spelling_groups(box_scores: DataFrame) -> DataFrame:
    """Cluster spelling variants of a name, using the most frequent one as ``preferred_name``.

    Two spellings are linked if they occur on the same team and are at most one edit apart, ignoring
    case, accents and spaces. Links are transitive, including across teams.
    """
    name_team_counts = pin(
        box_scores.dropna(subset="player_name")
        .groupBy("player_name", "team")
        .agg(F.count("*").alias("line_count"))
        .withColumn("text", names.normalize_name("player_name"))
    )
    # Within a team, link spellings with the same normalized form to a single representative.
    team_spellings = name_team_counts.dropna(subset="team")
    representatives = team_spellings.groupBy("text", "team").agg(
        F.min("player_name").alias("a")
    )
    exact_edges = join_lookup(
        team_spellings, representatives, ["text", "team"]
    ).selectExpr("a", "player_name AS b")
    fuzzy_edges = fuzzy_match(team_spellings, team_spellings, 1, within="team").filter(
        "text < match"
    )
    fuzzy_edges = join_lookup(fuzzy_edges, representatives, ["text", "team"])
    fuzzy_edges = join_lookup(
        fuzzy_edges, representatives.toDF("match", "team", "b"), ["match", "team"]
    )
    edges = exact_edges.unionByName(fuzzy_edges.select("a", "b")).filter("a != b")

    spellings = name_team_counts.groupBy("player_name").agg(
        F.sum("line_count").alias("line_count")
    )
    clustered = with_component(spellings, "player_name", connected_components(edges))
    clusters = clustered.groupBy("component").agg(
        F.expr(
            "min_by(player_name, struct(-line_count, player_name)) AS preferred_name"
        ),
        F.count("*").alias("group_size"),
    )
    return join_lookup(clustered, clusters, ["component"]).drop("component")


def _with_min_matching_id(
    rows: DataFrame,
    roster: DataFrame,
    column_mapping: Mapping[str, str],
    output_col: str,
) -> DataFrame:
    """Add the lowest matching active player id as ``output_col``.

    ``column_mapping`` maps each roster column to the column of ``rows`` it must match.
    """
    join_keys = [f"_{column}_key" for column in column_mapping]
    min_ids = (
        active_players(roster)
        .dropna(subset=list(column_mapping))
        .withColumns(
            {
                key: names.fold_case_and_accents(column)
                for key, column in zip(join_keys, column_mapping)
            }
        )
        .groupBy(*join_keys)
        .agg(F.min("id").alias(output_col))
    )
    keyed = rows.withColumns(
        {
            key: names.fold_case_and_accents(column)
            for key, column in zip(join_keys, column_mapping.values())
        }
    )
    return join_lookup(keyed, min_ids, join_keys).drop(*join_keys)


def _name_key() -> Column:
    return F.concat("last_key", F.lit(","), "first_key").alias("name_key")


def _with_roster_keys(roster: DataFrame) -> DataFrame:
    return roster.dropna(subset=("last_name", "first_name")).withColumns(
        {
            "last_key": names.fold_case_and_accents("last_name"),
            "first_key": names.fold_case_and_accents("first_name"),
        }
    )


def _with_line_keys(rows: DataFrame) -> DataFrame:
    return with_name_words(rows).withColumns(
        {
            "last_key": names.fold_case_and_accents("last_word"),
            "first_key": names.fold_case_and_accents("first_word"),
        }
    )
