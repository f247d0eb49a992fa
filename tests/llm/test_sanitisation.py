"""Tests for PII detection and disclosure-based term redaction against reference implementations.

All addresses, numbers and names in this module are synthetic.
"""

import hashlib
import math
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger.llm import bloom, queries
from courtledger.llm.identifiers import PII_DETECTORS, build_phrase_detector
from courtledger.llm.sanitisation import sanitise
from tests.llm import corpus
from tests.llm.corpus import numbered, random_text, records

WORD_PATTERN = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")


def is_card(found):
    digits = re.sub(r"\D", "", found)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= len(re.sub(r"\D", "", found)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_of(row):
    return [tuple(span.values()) for span in row["spans"]]


def find_sensitive_words(texts):
    """Find sensitive words by applying the default thresholds to document frequencies."""
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        words = [
            (match[0].encode().lower(), *match.span())
            for match in WORD_PATTERN.finditer(text)
        ]
        pairs, entities = set(), set()
        for _, start, end in find_reference_spans(text):
            context = [w for w in words if w[2] <= start][-8:] + [
                w for w in words if w[1] >= end
            ][:8]
            entities.add(entity := text[start:end].lower())
            pairs |= {(entity, word) for word, _, _ in context}
        term_counts.update({word for word, _, _ in words})
        entity_counts.update(entities)
        pair_counts.update(pairs)
    priors = {entity: count / len(texts) for entity, count in entity_counts.items()}
    return {
        term
        for (entity, term), pair_count in pair_counts.items()
        if math.log(
            (pair_count + priors[entity] / 3)
            / (term_counts[term] + 1 / 3)
            / priors[entity]
        )
        > -0.95 * math.log(priors[entity])
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a_@.-+ (é", "1", "25", "256", "4111", "1111", "b.c", "1.2"])
    )
)
def test_detectors_match_reference_patterns(fragments):
    text = "".join(fragments)
    actual = [
        (detector.kind, *match.span())
        for detector in PII_DETECTORS
        for match in detector.find(text)
    ]
    assert sorted(actual, key=lambda span: span[1]) == find_reference_spans(text)


def test_detectors_run_in_linear_time_on_long_non_matching_input():
    text = "@ +" + "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1"
    start_time = time.process_time()
    assert [match for detector in PII_DETECTORS for match in detector.find(text)] == []
    assert time.process_time() - start_time < 10


def test_query_matches_reference_implementation(spark, sample, tmp_path):
    texts = [doc["text"] for doc in corpus.read_sample_rows(sample, "documents")]
    texts += texts[:300] * 2
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = records(queries.personal_data(spark, str(tmp_path)), "doc_id")
    sensitive_words = find_sensitive_words(texts)
    assert sensitive_words
    for row, text in zip(rows, texts, strict=True):
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        for kind in REFERENCE_DETECTORS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
        spans = row["spans"].split(",") if row["spans"] else []
        assert [span for span in spans if span in base_spans] == base_spans
        sensitive_spans = [
            m.span()
            for m in WORD_PATTERN.finditer(text)
            if m[0].encode().lower() in sensitive_words
        ]
        extra_spans = [span.split(":") for span in spans if span not in base_spans]
        assert [
            (int(start), int(end)) for _, start, end in extra_spans
        ] == sensitive_spans


@pytest.mark.parametrize("sieve_keys", [bloom.SIEVE_KEYS, 40])
def test_redacts_every_occurrence_of_sensitive_terms(spark, monkeypatch, sieve_keys):
    monkeypatch.setattr(bloom, "SIEVE_KEYS", sieve_keys)
    signature = "ask Zyxwa Marlowe at zm@example.org"
    pii_texts = [
        f"{random_text(n, 9)} {signature} {random_text(-n - 1, 9)}" for n in range(30)
    ]
    clean_texts = [f"ask at the market {random_text(n + 100, 9)}" for n in range(170)]
    rows = records(
        sanitise(numbered(spark, ["né ZYXWA, Marlowe", *pii_texts, *clean_texts])),
        "doc_id",
    )
    assert rows[0]["sanitised"] == "né [REMOVED], Mar*"
    assert spans_of(rows[0]) == [("removed", 3, 8), ("generalised", 10, 17)]
    assert all(
        " ask [REMOVED] Mar* at [EMAIL] " in row["sanitised"] for row in rows[1:31]
    )
    assert [row["sanitised"] for row in rows[31:]] == clean_texts


def test_redacts_listed_phrases_and_ignores_rare_cooccurrences(spark):
    texts = ["Grey Fever needs qilozan"] * 3 + ["grey fever in Uxby"] * 2
    texts += ["needs rest in bed"] * 40
    result_df = sanitise(
        numbered(spark, texts),
        detectors=[build_phrase_detector("illness", ["grey fever"])],
    )
    expected = {"[ILLNESS] needs [REMOVED]", "[ILLNESS] in Uxby", "needs rest in bed"}
    assert {row["sanitised"] for row in records(result_df)} == expected


def test_redacts_unique_name_next_to_rare_email_address(spark):
    texts = ["ask Zyxwa at z@example.org", *["ask Qilo at q@example.org"] * 2]
    rows = records(sanitise(numbered(spark, texts + ["ask at the market"] * 1000)))
    assert {row["sanitised"] for row in rows} == {
        "ask [REMOVED] at [EMAIL]",
        "ask at the market",
    }


def test_edge_case_rows(spark):
    long_text = "é " * 1_000_000 + "4111 1111 1111 1111"
    overlapping_text = "😀 1.2.3.4@a.b +1 (555) 555-0100"
    docs = [
        (1, None),
        (2, ""),
        *[(3, overlapping_text)] * 2,
        (4, long_text),
        (None, "9.9.9.9"),
    ]
    input_df = corpus.with_colliding_columns(
        corpus.table(spark, docs), "spans", "sanitised"
    )
    rows = records(sanitise(input_df), "doc_id")
    overlapping_spans = [("email", 2, 13), ("ip", 2, 9), ("phone", 14, 31)]
    expected = [
        [],
        [],
        overlapping_spans,
        overlapping_spans,
        [("card", 2_000_000, 2_000_019)],
        [("ip", 0, 7)],
    ]
    assert list(map(spans_of, rows)) == expected
    assert [row["sanitised"] for row in rows[:3]] == [None, "", "😀 [EMAIL] [PHONE]"]
    assert corpus.are_colliding_columns_preserved(rows)


def test_empty_input(spark):
    assert records(sanitise(numbered(spark, []))) == []
