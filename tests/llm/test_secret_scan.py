"""Tests for the secret scan against a brute-force pairwise reference. All credentials are fake."""

import hashlib
import random
import re
from itertools import groupby

import pytest
import regex

from courtledger.llm import queries
from courtledger.llm.credential_parts import (
    COMPLEMENTARY_KINDS,
    CREDENTIAL_PATTERNS,
    SCOPE_BREAK_PATTERN,
    CredentialPattern,
)
from courtledger.llm.secret_scan import find_secrets, redact_secrets
from courtledger.storage.scratch import ScratchDir, pin
from tests.llm.corpus import (
    are_colliding_columns_preserved,
    numbered,
    records,
    read_sample_rows,
    table,
    with_colliding_columns,
)
from tests.plans import get_physical_plan

ACCESS = "AKIA" + "MADEUP00" * 2
BLOB = "MadeUp0/" * 5
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Reference rules for high-confidence matches: (pattern, capture group, minimum group length).
HIGH_CONFIDENCE_RULES = {
    "assign": (f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
}
HIGH_CONFIDENCE_RULES["hex"] = ("[0-9a-f]+", 0, 24)
KINDS = [credential.kind for credential in CREDENTIAL_PATTERNS]
FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:-1],
        BLOB,
        BLOB.lower(),
        HEX,
        HEX[:23],
        "token=token: abcdefgh",
        "pwd=n0!p",
    ),
    *(
        'API_KEY" : "made.up"',
        "secret=short",
        "user=ann",
        "Login: 'bo'",
        "host=example.test:54",
    ),
    *(
        "https://example.test/x",
        "db://ann:made-up@example.test",
        "\u017fecret=abcdefgh",
        "🙂é語",
    ),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n \r\n",
        "\n[other]\n",
        "\n---",
        "x" * 17,
        "plain words " * 3,
    ),
]


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def sort_spans(spans):
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def brute_force_spans(text, max_distance=256):
    text, candidates = text or "", find_high_confidence_spans(text)
    for credential in CREDENTIAL_PATTERNS[len(HIGH_CONFIDENCE_RULES) :]:
        for match in regex.finditer(credential.pattern, text, regex.ASCII):
            has_mixed_chars = all(
                re.search(char_class, match[0])
                for char_class in ("[a-z]", "[A-Z]", "[0-9]")
            )
            candidates += [(credential.kind, *match.span())] * (
                credential.kind != "blob" or has_mixed_chars
            )
    scope_breaks = [
        match.start()
        for match in regex.finditer(SCOPE_BREAK_PATTERN.replace(r"\z", r"\Z"), text)
    ]

    def are_linked(span, other):
        first, second = sorted([span[1:], other[1:]])
        return (
            (
                (span[0], other[0]) in COMPLEMENTARY_KINDS
                or (other[0], span[0]) in COMPLEMENTARY_KINDS
            )
            and second[0] - first[1] <= max_distance
            and first[1] != second[1]
            and not any(first[0] < pos < second[0] for pos in scope_breaks)
        )

    spans_with_links = [
        (*span, sorted({other[0] for other in candidates if are_linked(span, other)}))
        for span in candidates
    ]
    return sort_spans(
        span for span in spans_with_links if span[0] in HIGH_CONFIDENCE_RULES or span[3]
    )


def collect_spans(docs_df, **options):
    rows = records(find_secrets(docs_df, **options), "doc_id", "text")
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)


def redacted(text, spans):
    secret_positions = {
        pos for span in spans for pos in range(span["start"], span["end"])
    }
    runs = groupby(range(len(text or "")), secret_positions.__contains__)
    segments = (
        "[SECRET]" if is_secret else "".join(text[pos] for pos in run)
        for is_secret, run in runs
    )
    return text and "".join(segments)


def test_reports_low_confidence_matches_only_near_complementary_match(spark):
    cases = {
        f"{ACCESS}\n{BLOB}": [ACCESS, BLOB],
        f"{ACCESS}\n\n{BLOB}": [ACCESS],
        f"{ACCESS}{' ' * 256}{BLOB}": [ACCESS, BLOB],
        f"{ACCESS}{' ' * 257}{BLOB}": [ACCESS],
        f"see https://example.test and {BLOB}": [],
        f"client_id={BLOB}": [],
        "user=ann at https://example.test": [],
        "[one]\nuser=ann\n[two]\npwd=n0!p": [],
        "🙂 Server=db;Uid=ann;Pwd=n0!p;": ["Server=db", "Uid=ann", "Pwd=n0!p"],
        "db://ann:made-up@example.test/x": [
            "db://ann:made-up@example.test",
            "ann",
            "made-up",
        ],
        "bypass=open, superuser=ann": [],
    }
    actual = collect_spans(numbered(spark, cases))
    for (text, expected), spans in zip(cases.items(), actual, strict=True):
        assert [text[start:end] for _, start, end, _ in spans] == expected
    assert [linked_kinds for *_, linked_kinds in actual[0]] == [["blob"], ["access"]]


@pytest.mark.parametrize("reach", [0, 25, 256])
def test_mixed_fragments_match_brute_force(spark, reach):
    rng = random.Random(reach)
    texts = [
        rng.choice(["", " "]).join(rng.choices(FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    expected = [brute_force_spans(text, reach) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(KINDS)
    assert collect_spans(numbered(spark, texts), reach=reach) == expected


def test_query_matches_brute_force(spark, sample):
    expected = []
    for row in read_sample_rows(sample, "documents"):
        base_spans = sort_spans(find_high_confidence_spans(row["text"]))
        counts = [
            sum(span[0] == kind for span in base_spans)
            for kind in HIGH_CONFIDENCE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                format_spans(brute_force_spans(row["text"])),
            )
        )
    result_df = queries.secret_scan(spark, str(sample))
    assert result_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert [tuple(row.values()) for row in records(result_df, "doc_id")] == expected
    assert any(row[-1] for row in expected)


def test_edge_case_rows_and_colliding_columns(spark):
    rows = [(1, None), (2, ""), (3, HEX), (3, HEX), (3, f"x {HEX}"), (None, ACCESS)]
    actual = records(
        find_secrets(with_colliding_columns(table(spark, rows), "spans")),
        "doc_id",
        "text",
    )
    offsets = [
        [(span["start"], span["end"]) for span in row["spans"]] for row in actual
    ]
    assert offsets == [[], [], [(0, 32)], [(0, 32)], [(2, 34)], [(0, 20)]]
    assert are_colliding_columns_preserved(actual)
    assert find_secrets(numbered(spark, [])).count() == 0


def test_scans_long_texts_and_dense_scopes_without_truncation(spark):
    texts = [
        "uid=ann pwd=n0!p é " * 10_000,
        "f" * 1_000_000,
        "token" + " " * 1_000_000 + "://:",
    ]
    dense_spans, hex_spans, empty_spans = collect_spans(numbered(spark, texts))
    assert len(dense_spans) == 20_000 and dense_spans[-1] == (
        "passphrase",
        189_989,
        189_997,
        ["user"],
    )
    assert (hex_spans, empty_spans) == ([("hex", 0, 1_000_000, [])], [])


def test_redacts_exactly_the_characters_in_spans(spark):
    rng = random.Random(1)
    texts = [
        *(f"\ufeff🙂 {ACCESS}\ufeff{BLOB}", "db://ann:made-up@example.test/x"),
        *(
            ACCESS + HEX[10:] * 2,
            None,
            "",
            "plain",
            "plain",
            "uid=ann pwd=n0!p é " * 10_000,
        ),
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(300)),
    ]
    scanned_df = find_secrets(
        with_colliding_columns(numbered(spark, texts), "redacted")
    )
    rows = records(redact_secrets(scanned_df), "doc_id")
    actual = [row["redacted"] for row in rows]
    assert actual[:3] == ["\ufeff🙂 [SECRET]\ufeff[SECRET]", "[SECRET]/x", "[SECRET]"]
    assert actual == [redacted(row["text"], row["spans"]) for row in rows]
    assert [row["text"] for row in rows] == texts and are_colliding_columns_preserved(
        rows
    )
    assert redact_secrets(scanned_df.limit(0)).count() == 0
    assert not re.search(
        "Python|Exchange", get_physical_plan(redact_secrets(pin(scanned_df)))
    )


def test_supports_custom_credential_patterns(spark):
    options = {
        "parts": [
            CredentialPattern("door", r"door \d+"),
            CredentialPattern("pin", r"#\d+"),
        ],
        "scope_break": ";",
    }
    docs_df = numbered(spark, ["door 7 #1234; #5678"])
    assert collect_spans(docs_df, complements=[("door", "pin")], **options) == [
        [("door", 0, 6, ["pin"]), ("pin", 7, 12, ["door"])]
    ]


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans, original_pin = [], ScratchDir.pin

    def record_plan_and_pin(scratch, df, *args):
        plans.append(get_physical_plan(df))
        return original_pin(scratch, df, *args)

    monkeypatch.setattr(ScratchDir, "pin", record_plan_and_pin)
    docs_df = spark.sql(f"SELECT id AS doc_id, '{HEX}' AS text FROM range(2)")
    plans.append(get_physical_plan(find_secrets(docs_df)))
    assert len(plans) == 3
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", "".join(plans))
