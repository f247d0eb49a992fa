"""Patterns for credential components, and the pairs of components that complement each other.

A credential consists of an identity, a secret that authenticates it, and the endpoint it grants
access to. The patterns are Java regular expressions, and each runs in time linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class CredentialPattern(NamedTuple):
    """A rule that detects the leftmost, non-overlapping ``pattern`` matches satisfying ``accepts``.

    A ``strong`` match is a finding on its own; a weak one counts only near a complementary match.
    Every match is non-empty and contains at least one of ``hints``, so texts containing none of
    them can be skipped.
    """

    kind: str
    pattern: str
    strong: bool = False
    hints: Sequence[str] = ("",)
    accepts: Callable[[Column], Column] = F.isnotnull


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_URL_USER_CHARS = "[A-Za-z0-9._%+-]"


def _build_setting_pattern(key_pattern: str, value_pattern: str) -> str:
    """Build a key-value regex. The key is case-insensitive and cannot be the suffix of a word."""
    return (
        rf"""(?<![A-Za-z0-9])(?i:{key_pattern})["']?+ *+[:=] *+["']?+{value_pattern}"""
    )


def _has_long_value(found: Column) -> Column:
    return F.length(F.regexp_extract(found, _ASSIGNMENT_PATTERN, 2)) >= 6


def _has_mixed_case_and_digits(found: Column) -> Column:
    return found.rlike("[a-z]") & found.rlike("[A-Z]") & found.rlike("[0-9]")


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign", _ASSIGNMENT_PATTERN, strong=True, hints=":=", accepts=_has_long_value
    ),
    CredentialPattern("access", "AKIA[A-Z0-9]{16,}+", strong=True, hints=["AKIA"]),
    CredentialPattern("hex", "[0-9a-f]{24,}+", strong=True),
    # Identity: a key-value setting, or the username in a service URL.
    CredentialPattern(
        "user",
        _build_setting_pattern(
            "user(?:_?name|_?id)?|uid|login|client_?id|account_?name",
            "[A-Za-z0-9._%+/=@-]++",
        )
        + rf"|(?<=://){_URL_USER_CHARS}{{1,64}}+(?=:[^\s:/@]++@)",
        hints=":=",
    ),
    # Secrets that are too short, unusually formatted or ambiguously named to detect on their own.
    CredentialPattern(
        "passphrase",
        _build_setting_pattern(
            "pass(?:word|wd|phrase|code)?|pwd|account_?key", r"""[^\s"',;]{4,}+"""
        )
        + rf"|(?<=:)(?<=://{_URL_USER_CHARS}{{1,64}}:)[^\s:/@]++(?=@)",
        hints=":=",
    ),
    CredentialPattern(
        "blob",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+={0,2}+",
        accepts=_has_mixed_case_and_digits,
    ),
    CredentialPattern(
        "endpoint",
        r"(?<![A-Za-z0-9+])[A-Za-z0-9+]++://(?:[^\s/@]++@)?+[A-Za-z0-9.-]++(?::[0-9]++)?+|"
        + _build_setting_pattern(
            "host(?:_?name)?|server|endpoint", "[A-Za-z0-9.-]++(?!://)(?::[0-9]++)?+"
        ),
        hints=":=",
    ),
)

# Pairs of kinds that complement each other. URLs often contain checksums and random ids, so an
# endpoint pairs only with explicitly labelled secrets.
COMPLEMENTARY_KINDS = (
    *(
        ("access", secret_kind)
        for secret_kind in ("assign", "hex", "passphrase", "blob")
    ),
    *(("user", secret_kind) for secret_kind in ("assign", "hex", "passphrase", "blob")),
    *(("endpoint", other_kind) for other_kind in ("assign", "access", "passphrase")),
)

# A scope ends before a blank line, a ``[section]`` header or a ``---`` separator.
SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*+\n|\[[^\]\n]*+\][ \t\r]*+(?:\n|\z)|---)"
