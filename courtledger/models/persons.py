"""Entity resolution for players across spelling variants, duplicate roster ids and shared names.

1. Merge roster ids with the same name and birthdate into one person.
2. Map each spelling to a canonical name, using the roster or a fuzzy match on the same team. Fuzzy
   matches that repeatedly appear in the same games are rejected.
3. Treat a name as one person, unless profiles show several people or the name repeatedly appears
   for multiple teams in the same week.
4. Match each team season of a shared name to the profile with that team and those years. A team's
   seasons with the same matched person, or with no match, form a stint (the ``spell`` column).
5. Link stints into careers where a trade is plausible. Assign each career to the person matched to
   one of its stints, falling back to the only available candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.functions.names import normalize_name
from courtledger.operators.fuzzy import fuzzy_match
from courtledger.operators.graph import connected_components, with_component
from courtledger.operators.keyed import (
    first_per_key,
    join_lookup,
    anti_join,
    last_per_key,
)
from courtledger.schemas import POOLED_NAME
from courtledger.stats.identity import link_with_fallback
from courtledger.storage.scratch import pin

# Transposing two adjacent letters counts as two edits.
MAX_EDIT_DISTANCE = 2
# One game may be duplicated under two spellings. Names that share more games are different players.
MAX_SHARED_GAMES = 1
# A profile can be out of date by this many half seasons and still match a season.
MAX_YEARS_GAP = 2

_TEAM_SEASON = ["name", "team", "season"]


def resolve_persons(
    box_scores: DataFrame, roster: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Assign each line a stable ``person_id`` and the ``evidence`` used to resolve it.

    ``roster`` may contain multiple rows per id, including inactive ones. A person's id is their
    lowest roster id. Unlisted players get a negative synthetic id derived from their name.
    Synthetic ids are also given to pooled bench lines (one per team) and unnamed lines (one each).

    ``evidence`` is ``name``, ``spelling`` or ``unlisted`` for a name that belongs to one person;
    ``profile``, ``trade`` or ``dates`` for a shared name, or ``ambiguous`` if the line has too little
    data to disambiguate; and ``unnamed`` or ``pooled`` for a line that identifies no player.
    """
    # Resolve per (spelling, team, season), so each ``days`` array is bounded by the season length.
    lines = box_scores.withColumn("season", season())
    appearances = pin(
        lines.filter(F.col("player_name") != POOLED_NAME)
        .groupBy("player_name", "team", "season")
        .agg(F.count("*").alias("lines"), F.collect_set("game_date").alias("days"))
    )
    name_variants = pin(_roster_name_variants(roster, profiles))
    person_lookup = pin(_build_person_lookup(name_variants, profiles))
    spellings = _resolve_spellings(appearances, name_variants, person_lookup)
    canonicalized = pin(join_lookup(appearances, spellings, ["player_name"]))
    week_sql = "explode_outer(array_distinct(transform(days, day -> trunc(day, 'week')))) AS week"
    weeks = canonicalized.selectExpr(*_TEAM_SEASON, week_sql).distinct()
    name_defaults = pin(_default_person_by_name(weeks, person_lookup))
    shared_name_weeks = join_lookup(
        weeks.dropna(), name_defaults.filter("is_shared"), ["name"], "left_semi"
    )
    disambiguated = _disambiguate_shared_names(
        shared_name_weeks, person_lookup, box_scores
    )

    resolved = join_lookup(
        join_lookup(canonicalized, name_defaults, ["name"]), disambiguated, _TEAM_SEASON
    )
    resolved = resolved.selectExpr(
        "player_name",
        "team",
        "season",
        "coalesce(namesake_id, bearer_id) AS person_id",
        "coalesce(told_apart_by, IF(is_shared, 'ambiguous', traced_by)) AS evidence",
    )
    is_unnamed = F.isnull("player_name")
    fallback_id = F.when(is_unnamed, _synthetic_id("id")).otherwise(
        _synthetic_id("player_name", "team")
    )
    return join_lookup(lines, resolved, ["player_name", "team", "season"]).select(
        "id",
        "player_name",
        "team",
        F.coalesce("person_id", fallback_id).alias("person_id"),
        F.coalesce("evidence", F.when(is_unnamed, "unnamed").otherwise("pooled")).alias(
            "evidence"
        ),
    )


def _roster_name_variants(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every name listed for each id, including inactive players so their old lines match."""
    full_name_sql = "concat(first_name, ' ', last_name)"
    profile_names = profiles.selectExpr(
        "player_id AS id", f"{full_name_sql} AS full_name", "first_name", "last_name"
    )
    return (
        roster.select(*profile_names.columns)
        .unionByName(profile_names)
        .withColumn("full_name", F.expr(f"coalesce(full_name, {full_name_sql})"))
        .dropna(subset="full_name")
        .distinct()
        .withColumn("is_active", F.lit(True))
    )


def _build_person_lookup(name_variants: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map each listed ``id`` to its ``name``, ``person_id`` and latest profile attributes."""
    profile_cols = ["birthdate", "team", "from_year", "to_year"]
    profiles = profiles.withColumnsRenamed(
        {"player_id": "id", "team_abbreviation": "team"}
    )
    latest_profiles = last_per_key(
        profiles.select("id", "file_id", *profile_cols),
        ["id"],
        ["file_id", *profile_cols],
    )
    # Fall back to the profile's team if birthdate is null. Same-name ids with no profile are merged.
    ids = (
        name_variants.groupBy("id")
        .agg(F.min(normalize_name("full_name")).alias("name"))
        .join(latest_profiles, "id", "left")
        .selectExpr("*", "coalesce(string(birthdate), team) AS mark")
    )
    persons = ids.groupBy("name", "mark").agg(F.min("id").alias("person_id"))
    return join_lookup(ids, persons, ["name", "mark"]).selectExpr(
        "id",
        "name",
        "person_id",
        "team",
        "from_year",
        "to_year",
        "mark IS NOT NULL AS has_profile",
    )


def _resolve_spellings(
    appearances: DataFrame, name_variants: DataFrame, person_lookup: DataFrame
) -> DataFrame:
    """Map each spelling to a canonical name, returning ``(player_name, name, traced_by)``.

    A listed spelling keeps its own name, so teammates with similar names are not merged. Any other
    maps to the closest listed spelling on one of its teams, falling back to the most frequent fuzzy
    match. Candidates that share more than ``MAX_SHARED_GAMES`` games with it are excluded.
    """
    listed_names = person_lookup.selectExpr("id AS player_id", "name AS own")
    linked = pin(
        join_lookup(
            link_with_fallback(appearances, name_variants), listed_names, ["player_id"]
        ).select(
            "player_name",
            "team",
            "lines",
            "days",
            "own",
            normalize_name("player_name").alias("text"),
        )
    )
    unlisted = (
        linked.filter("own IS NULL").select("player_name", "team", "text").distinct()
    )
    spelling_stats = linked.groupBy("text", "team").agg(
        F.min("own").alias("borrowed"),
        F.sum("lines").alias("lines"),
        F.array_distinct(F.flatten(F.collect_set("days"))).alias("days"),
    )
    candidates = (
        fuzzy_match(unlisted, linked, MAX_EDIT_DISTANCE, within="team")
        .join(
            spelling_stats.selectExpr("text", "team", "days AS own_days"),
            ["text", "team"],
        )
        .join(spelling_stats.withColumnRenamed("text", "match"), ["match", "team"])
        .filter(
            f"text = match OR size(array_intersect(own_days, days)) <= {MAX_SHARED_GAMES}"
        )
        .drop("own_days", "days")
    )
    match_order = [
        F.expr(f"nvl2(borrowed, distance, {MAX_EDIT_DISTANCE + 1})"),
        -F.col("lines"),
        "match",
    ]
    best_matches = first_per_key(
        unlisted.join(candidates, ["text", "team"]), ["player_name"], match_order
    )
    spellings = linked.select("player_name", "own", "text").distinct()
    return spellings.join(best_matches.drop("text"), "player_name", "left").select(
        "player_name",
        F.coalesce("own", "borrowed", "match", "text").alias("name"),
        F.when(F.isnotnull("own"), "name")
        .when(F.isnotnull("borrowed"), "spelling")
        .otherwise("unlisted")
        .alias("traced_by"),
    )


def _default_person_by_name(weeks: DataFrame, person_lookup: DataFrame) -> DataFrame:
    """Return ``(name, bearer_id, is_shared)`` for each name.

    ``bearer_id`` is the name's default person id, preferring people with a profile.
    """
    # Each trade adds at most one two-team week, so one career has no more such weeks than teams.
    name_stats = weeks.groupBy("name").agg(
        F.expr(
            "count(team, week) - count(DISTINCT IF(team IS NULL, NULL, week)) AS double_weeks"
        ),
        F.count_distinct("team").alias("teams"),
    )
    default_persons = person_lookup.groupBy("name").agg(
        F.expr("min_by(person_id, struct(NOT has_profile, person_id)) AS listed_id"),
        F.expr("count(DISTINCT IF(has_profile, person_id, NULL)) AS profiled"),
    )
    return name_stats.join(default_persons, "name", "left").select(
        "name",
        F.coalesce("listed_id", _synthetic_id("name")).alias("bearer_id"),
        F.expr("zeroifnull(profiled) > 1 OR double_weeks > teams AS is_shared"),
    )


def _disambiguate_shared_names(
    weeks: DataFrame, person_lookup: DataFrame, box_scores: DataFrame
) -> DataFrame:
    """Return ``(name, team, season, namesake_id, told_apart_by)`` for the shared names."""
    seasons = weeks.groupBy(*_TEAM_SEASON).agg(F.collect_set("week").alias("weeks"))
    stints = pin(
        join_lookup(
            seasons, _match_seasons_by_team(seasons, person_lookup), _TEAM_SEASON
        )
        .groupBy("name", "team", "claimed_by")
        .agg(
            F.flatten(F.collect_list("weeks")).alias("weeks"),
            F.collect_list("season").alias("seasons"),
        )
        .withColumn("spell", F.to_json(F.struct("name", "team", "claimed_by")))
    )
    careers = with_component(
        stints,
        "spell",
        connected_components(_candidate_trade_pairs(stints, box_scores)),
    )
    career_matches = careers.groupBy("name", "component").agg(
        F.min("claimed_by").alias("career_of"),
        F.expr("min_by(spell, struct(array_min(weeks), spell)) AS first_spell"),
    )
    careers = pin(join_lookup(careers, career_matches, ["name", "component"]))
    person_id = F.coalesce(
        "claimed_by", "career_of", "free_id", _synthetic_id("first_spell")
    )
    return join_lookup(
        careers, _match_remaining_careers(careers, person_lookup), ["component"]
    ).select(
        "name",
        "team",
        F.explode("seasons").alias("season"),
        person_id.alias("namesake_id"),
        F.when(F.isnotnull("claimed_by"), "profile")
        .when(F.isnotnull("career_of"), "trade")
        .otherwise("dates")
        .alias("told_apart_by"),
    )


def _match_seasons_by_team(seasons: DataFrame, person_lookup: DataFrame) -> DataFrame:
    """Set each season's ``claimed_by`` to the person with that name and team and the closest years."""
    # A profile may label a season by either its start year or its end year.
    gaps = (
        f"greatest(from_year - season - {shift}, season - to_year, 0)"
        for shift in (0, 1)
    )
    return (
        seasons.join(person_lookup, ["name", "team"])
        .withColumn("gap", F.expr(" + ".join(gaps)))
        .filter(F.col("gap") <= MAX_YEARS_GAP)
        .groupBy(*_TEAM_SEASON)
        .agg(F.expr("min_by(person_id, struct(gap, person_id)) AS claimed_by"))
    )


def _match_remaining_careers(careers: DataFrame, person_lookup: DataFrame) -> DataFrame:
    """Return ``(component, free_id)`` for unmatched careers with exactly one candidate person.

    Only seasons in which the name has a single unmatched career are considered. A candidate has the
    same name, is not matched to another career that season, and either has no profile or has one
    that covers the season.
    """
    seasons = careers.select(
        "name",
        "component",
        F.explode("seasons").alias("season"),
        F.coalesce("claimed_by", "career_of").alias("person_id"),
    )
    candidates = (
        seasons.filter("person_id IS NULL")
        .groupBy("name", "season")
        .agg(F.min("component").alias("component"), F.max("component").alias("another"))
        .filter("component = another")
        .join(person_lookup, "name")
        .filter("(season BETWEEN from_year AND to_year) IS NOT FALSE")
    )
    return (
        anti_join(candidates, seasons, ["name", "season", "person_id"])
        .groupBy("component")
        .agg(
            F.expr(
                "IF(min(person_id) = max(person_id), min(person_id), NULL) AS free_id"
            )
        )
    )


def _candidate_trade_pairs(stints: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return pairs of stints that could belong to the same career.

    The teams must have played each other, and the stints may overlap by at most one week. Joining
    through each team's opponents avoids comparing all pairs of stints for a name.
    """
    left = stints.selectExpr("name", "team", "struct(spell, weeks, claimed_by) AS here")
    right = stints.selectExpr(
        "name", "team AS opponent", "struct(spell, weeks, claimed_by) there"
    )
    return (
        left.join(_opponent_pairs(box_scores), "team")
        .join(right, ["name", "opponent"])
        .filter("size(array_intersect(here.weeks, there.weeks)) <= 1")
        .filter("coalesce(here.claimed_by = there.claimed_by, true)")
        .selectExpr("here.spell AS a", "there.spell AS b")
    )


def _opponent_pairs(box_scores: DataFrame) -> DataFrame:
    """Return each pair of opposing teams, with the one that has fewer opponents as ``team``.

    Orienting pairs by degree limits the join fan-out for teams with very many opponents.
    """
    pairs = box_scores.filter("team < opponent").select("team", "opponent").distinct()
    degrees = (
        pairs.selectExpr("explode(array(team, opponent)) AS team")
        .groupBy("team")
        .count()
    )
    for side in ("team", "opponent"):
        pairs = join_lookup(pairs, degrees.toDF(side, f"{side}_rivals"), [side])
    return pairs.selectExpr(
        "IF(team_rivals <= opponent_rivals, team, opponent) AS team",
        "IF(team_rivals <= opponent_rivals, opponent, team) AS opponent",
    )


def _synthetic_id(*columns: str) -> Column:
    """Return a deterministic id below -1, avoiding roster ids and the -1 used for unmatched names."""
    return -2 - F.shiftrightunsigned(F.xxhash64(*columns), 2)
