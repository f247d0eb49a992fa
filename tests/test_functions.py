import re
import sys
import unicodedata
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtledger.functions import dates, keys, names
from courtledger.functions.rounding import two_places, two_places_of_float
from tests.builders import frame
from tests.compare import to_tuples


def apply(spark, sql_type, values, column_fn):
    df = frame(spark, {"value": sql_type}, [(value,) for value in values])
    return [result for (result,) in to_tuples(df.select(column_fn(F.col("value"))))]


def test_two_places_matches_python_round_for_small_ratios(spark):
    ratios = [
        made / attempted for made in range(-60, 201) for attempted in range(1, 201)
    ]
    ratios += [2**31 / 200, 1 / 2**31]
    rounded = apply(spark, "double", ratios, two_places)
    assert list(map(repr, rounded)) == [repr(round(ratio, 2) + 0.0) for ratio in ratios]


def test_two_places_of_float_rounds_after_float32_cast(spark):
    values = [step / 200 for step in range(-3000, 3000)] + [-0.001]
    rounded = apply(spark, "double", values, two_places_of_float)
    assert list(map(repr, rounded)) == [
        repr(round(float(np.float32(v)), 2) + 0.0) for v in values
    ]


def test_rounding_preserves_nulls(spark):
    assert apply(spark, "double", [None], two_places) == [None]
    assert apply(spark, "double", [None], two_places_of_float) == [None]


def test_fold_case_and_accents_matches_unicodedata(spark):
    def reference_fold(text):
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in decomposed if unicodedata.category(c)[0] != "M"
        ).lower()

    # Python and Java may use different Unicode versions, so test only characters they all agree on.
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if unicodedata.ucd_3_2_0.category(chr(code_point)) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        " ".join(characters[start : start + 40])
        for start in range(0, len(characters), 40)
    ]
    texts += ["KOVAČ", "Kovac\u030c", "Søren Straße", "김 Érik\n", ""]
    actual = apply(
        spark, "string", [*texts, None], lambda _: names.fold_case_and_accents("value")
    )
    assert actual == [*map(reference_fold, texts), None]


@pytest.mark.parametrize(
    ("name", "last", "first", "display"),
    [
        ("Stone, Ari", "Stone", "Ari", "Ari Stone"),
        ("Stone,Ari, Aaa.", "Stone", "Ari", "Ari Stone"),
        ("Reed, Blake Jr.", "Reed", "Blake", "Blake Reed Jr."),
        ("Van Dorn,  Cam", "Van", "Cam", "Cam Van Dorn"),
        ("Moss, Gale Lee Ann", "Moss", "Gale", "Gale Lee Ann Moss"),
        ("Moss, Gale  Lee", "Moss", "Gale", "Gale  Lee Moss"),
        (" Moss ,\tGale", "Moss", "Gale", "\tGale  Moss "),
        ("Stone", "Stone", None, None),
        ("Stone, , Ari", "Stone", None, None),
        (" , Ari", None, "Ari", None),
        (None, None, None, None),
    ],
)
def test_name_parts(spark, name, last, first, display):
    def extract_name_parts(name_col):
        return F.array(
            names.last_word(name_col),
            names.first_word(name_col),
            names.display_name(name_col),
        )

    assert apply(spark, "string", [name], extract_name_parts) == [
        [last, first, display]
    ]


def test_season_starts_on_august_first(spark):
    days = [date(2023, 7, 31), date(2023, 8, 1), date(2024, 2, 29), None]
    assert apply(spark, "date", days, dates.season) == [2022, 2023, 2023, None]


def test_day_and_hour_truncate_in_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 1, 10, 0, 5, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert apply(spark, "timestamp", timestamps, dates.utc_day) == [
        ts.date() for ts in timestamps
    ]
    hours = [ts.replace(minute=0) for ts in timestamps]
    assert apply(spark, "timestamp", timestamps, dates.utc_hour) == hours


def test_generated_api_keys_are_well_formed_and_unique(spark):
    keys_df = spark.range(2000).select(keys.generate_api_key())
    generated_keys = [key for _ in range(2) for (key,) in to_tuples(keys_df)]
    assert len(set(generated_keys)) == 4000
    assert all(re.fullmatch("[A-Za-z0-9]{30,40}", key) for key in generated_keys)
    assert {len(key) for key in generated_keys} == set(range(30, 41))


def test_api_key_format_validation(spark):
    candidate_keys = [
        "a" * 30,
        "Z9" * 20,
        "a" * 29,
        "a" * 41,
        "a" * 30 + "\n",
        "é" * 30,
    ]
    assert (
        apply(spark, "string", candidate_keys, keys.is_well_formed_key)
        == [True] * 2 + [False] * 4
    )
