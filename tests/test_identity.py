from courtledger import schemas
from courtledger.stats import identity
from tests.builders import at, box_scores, frame, line, roster, text_files
from tests.compare import assert_same_rows, to_tuples

HEADER = "id,full_name,first_name,last_name,is_active"

# (player name, expected id when matching on first and last word, expected id with the fallback)
NAME_LINK_CASES = [
    ("Stone, Ari", 101, 101),
    ("Stone, Ari, Aaa.", 101, 101),
    ("Reed, Blake Jr.", -1, 102),
    ("Van Dorn, Cam", -1, 103),
    ("KOVAC, Dario", 104, 104),
    ("Marsh, Eli", 105, 105),
    ("Cole, Finn", -1, -1),
    ("Moss, Gale Lee", 107, 107),
    (" Moss , Gale", 107, -1),
    ("Stone", -1, -1),
    (None, -1, -1),
]


def box_scores_for_names(spark, *names):
    return box_scores(spark, [line(player_name=name) for name in names])


def test_links_player_ids_with_and_without_fallback(spark):
    lines_df = box_scores_for_names(spark, *(name for name, *_ in NAME_LINK_CASES))
    for link_fn, id_index in (
        (identity.link_by_name, 1),
        (identity.link_with_fallback, 2),
    ):
        linked_df = link_fn(lines_df, roster(spark)).select("player_name", "player_id")
        assert_same_rows(
            linked_df, [(case[0], case[id_index]) for case in NAME_LINK_CASES]
        )


def test_row_id_concatenates_date_and_player_id(spark):
    linked_df = identity.link_lines(
        box_scores_for_names(spark, "Stone, Ari", "Nobody, Known"), roster(spark)
    )
    assert_same_rows(linked_df.select("row_id"), [("20230415101",), ("20230415-1",)])


def test_suggest_matches_handles_multibyte_characters_and_first_letter_edits(spark):
    names = ["Søren Ås", "Søren Ås", "Loren Ask", "Ari Stone"]
    roster_df = frame(
        spark, schemas.ROSTER, [(n, name, "", "", True) for n, name in enumerate(names)]
    )
    lines_df = box_scores_for_names(spark, "As, Soren", "Stone, Rai", "Stoneware, Ari")
    assert_same_rows(
        identity.suggest_matches(lines_df, roster_df),
        [
            ("As, Soren", 0, 1, 2),
            ("Stone, Rai", 3, 2, 1),
            ("Stoneware, Ari", None, None, 0),
        ],
    )


def test_spelling_groups_are_transitive_and_require_a_shared_team(spark):
    appearances = [("Stone, Ari", "AAA")] * 2 + [
        ("Stonne, Ari", "AAA"),
        ("Stonne, Ari", "BBB"),
    ]
    appearances += [("STONNÉ,Arik", "BBB"), ("STONE, ARI", "CCC"), ("Stone,Ari", None)]
    lines_df = box_scores(
        spark, [line(player_name=name, team=team) for name, team in appearances]
    )
    assert_same_rows(
        identity.spelling_groups(lines_df),
        [
            ("Stone, Ari", 2, "Stone, Ari", 3),
            ("Stonne, Ari", 2, "Stone, Ari", 3),
            ("STONNÉ,Arik", 1, "Stone, Ari", 3),
            ("STONE, ARI", 1, "STONE, ARI", 1),
            ("Stone,Ari", 1, "Stone,Ari", 1),
        ],
    )
