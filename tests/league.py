"""Synthetic data for two leagues, with distinct player styles and strengths plus edge-case rows."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np

from courtledger.schemas import COUNTS, POOLED_NAME
from tests.builders import line

# Per-minute stat rates of a typical player in each position.
_STAT_RATES_BY_POSITION = {
    "G": {"tpa": 0.22, "orb": 0.02, "drb": 0.08, "ast": 0.25, "stl": 0.06, "blk": 0.01},
    "F": {"tpa": 0.10, "orb": 0.05, "drb": 0.16, "ast": 0.10, "stl": 0.03, "blk": 0.03},
    "C": {"tpa": 0.01, "orb": 0.12, "drb": 0.30, "ast": 0.04, "stl": 0.01, "blk": 0.09},
}
_EDGE_CASE_OVERRIDES = [
    {"player_name": None},
    {"player_position": None},
    {"game_date": None},
    {"team": None},
    {"opponent": "T00"},
    {"minutes_played": None},
    {"minutes_played": 0},
    {"assists": -2},
    dict.fromkeys(COUNTS),
]


def generate_league_lines() -> list[dict]:
    """Generate two seasons of box-score lines for two six-team leagues with no interleague play."""
    rng = np.random.default_rng(7)
    rosters = {
        f"T{team:02}": [
            (
                f"Player{team}, No{slot}" if slot else POOLED_NAME,
                position,
                rng.uniform(0.1, 0.7),
            )
            for slot, position in enumerate("FGGFFC")
        ]
        for team in range(12)
    }

    def simulate_line(
        name: str, position: str, shots_per_minute: float, **game_fields: object
    ) -> dict:
        minutes = rng.integers(25, 41)
        rates = _STAT_RATES_BY_POSITION[position] | {
            "fga": shots_per_minute,
            "fta": 0.1,
            "tov": 0.06,
            "pf": 0.07,
        }
        counts = {stat: rng.poisson(rate * minutes) for stat, rate in rates.items()}
        twos, threes, free_throws = rng.binomial(
            [counts[s] for s in ("fga", "tpa", "fta")], 0.45
        )
        counts |= {
            "fga": counts["fga"] + counts["tpa"],
            "trb": counts["orb"] + counts["drb"],
        }
        made_shots = {"fgm": twos + threes, "tpm": threes, "ftm": free_throws}
        labels = {"player_name": name, "player_position": position, **game_fields}
        return line(
            mp=minutes,
            pts=2 * twos + 3 * threes + free_throws,
            **counts,
            **made_shots,
            **labels,
        )

    lines = []
    for season_start in (date(2022, 10, 20), date(2023, 10, 20)):
        for game_date in (
            season_start + timedelta(2 * round_no) for round_no in range(30)
        ):
            for league in (list(rosters)[:6], list(rosters)[6:]):
                for matchup in rng.permutation(league).reshape(-1, 2):
                    lines += [
                        simulate_line(
                            *player, game_date=game_date, team=team, opponent=opponent
                        )
                        for team, opponent in (matchup, matchup[::-1])
                        for player in rosters[team]
                    ]
    for index in rng.choice(len(lines), 90, replace=False):
        lines[index] |= _EDGE_CASE_OVERRIDES[index % len(_EDGE_CASE_OVERRIDES)]
    lines += lines[::150]
    return [row | {"id": i} for i, row in enumerate(lines)]
