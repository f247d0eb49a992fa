"""Pattern-based detectors for personally identifiable information (PII)."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple


class Detector(NamedTuple):
    """Finds the leftmost, non-overlapping matches of ``pattern`` that pass the ``accepts`` validator.

    Every valid match contains at least one of ``hints``, so most texts can skip the regex search.
    """

    kind: str
    pattern: re.Pattern
    hints: Sequence[str]
    accepts: Callable[[str], bool]

    def find(self, text: str) -> Iterator[re.Match]:
        """Yield the valid matches in ``text``. Matches that fail validation are not retried."""
        if any(hint in text for hint in self.hints):
            yield from (
                match for match in self.pattern.finditer(text) if self.accepts(match[0])
            )


def _is_email(found: str) -> bool:
    return "@" in found


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# The email and IP patterns also match their leading character run on its own. This avoids quadratic
# scanning: a long invalid run is consumed once instead of being retried from every character.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_ADDRESS_PATTERN = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

PII_DETECTORS = (
    Detector("email", _EMAIL_PATTERN, "@", _is_email),
    Detector("ip", _IP_ADDRESS_PATTERN, "0123456789", _is_ip_address),
    Detector("card", _CARD_NUMBER_PATTERN, "0123456789", _is_card_number),
    Detector("phone", _PHONE_NUMBER_PATTERN, "+", _is_phone_number),
)


def build_phrase_detector(kind: str, phrases: Sequence[str]) -> Detector:
    """Build a case-insensitive detector for a list of words or phrases, such as names or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Detector(
        kind, re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE), [""], bool
    )
