"""Parse and normalize names in ``Last, First`` format."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables decompose algorithmically, not by lookup (The Unicode Standard, section 3.12).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEAD_BASE = 0x1100
_VOWEL_BASE = 0x1161
_TAIL_BASE = 0x11A7
_VOWELS, _TAILS = 21, 28
_HANGUL_SYLLABLE_PATTERN = r"[\uAC00-\uD7A3]"


def comma_field(name: Column | str, position: int) -> Column:
    """Return the comma-separated field at 1-based ``position``, or an empty string if absent."""
    return F.split_part(name, F.lit(","), F.lit(position))


def last_word(name: Column | str) -> Column:
    """Return the first word of the surname, or null: ``Van`` for ``Van Dorn, Cam``."""
    return F.nullif(F.regexp_extract(name, r"^\s*([^\s,]*)", 1), F.lit(""))


def first_word(name: Column | str) -> Column:
    """The first word of the given names, or null: ``Blake`` for ``Reed, Blake Jr.``."""
    return F.nullif(F.regexp_extract(name, r"^[^,]*,\s*([^\s,]*)", 1), F.lit(""))


def is_well_formed(name: Column | str) -> Column:
    """Check whether the first two comma-separated fields each contain a word."""
    return F.regexp_like(name, F.lit(r"^\s*[^\s,][^,]*,\s*[^\s,]"))


def given_names(name: Column | str) -> Column:
    """Return the second comma-separated field, trimmed and split on spaces."""
    return F.split(F.trim(comma_field(name, 2)), " ")


def display_name(name: Column | str) -> Column:
    """Return the name in ``First Last`` order, or null if it is malformed.

    If there are exactly two given names, the second is treated as a suffix, so ``Reed, Blake Jr.``
    becomes ``Blake Reed Jr.``.
    """
    surname = comma_field(name, 1)
    given_parts = given_names(name)
    suffixed = F.concat_ws(" ", F.get(given_parts, 0), surname, F.get(given_parts, 1))
    reordered = F.when(F.size(given_parts) == 2, suffixed).otherwise(
        F.concat_ws(" ", given_parts, surname)
    )
    return F.when(is_well_formed(name), reordered)


def fold_case_and_accents(column: str) -> Column:
    """Normalize a string column for case- and accent-insensitive comparison.

    The text is canonically decomposed, stripped of combining marks and lower-cased. Spark has no
    Unicode normalization function, so the decomposition uses a character map built from Python's
    Unicode tables. It runs in the JVM and is skipped for ASCII text.
    """
    quoted = f"`{column}`"
    composed_chars, base_chars = _build_accent_mapping()
    decomposed = (
        f"translate({_decompose_hangul(quoted)}, '{composed_chars}', '{base_chars}')"
    )
    unaccented = rf"regexp_replace({decomposed}, r'\p{{M}}+', '')"
    return F.expr(
        f"lower(IF(octet_length({quoted}) = length({quoted}), {quoted}, {unaccented}))"
    )


def normalize_name(column: str) -> Column:
    """Fold the case and accents of a string column, and remove its spaces."""
    return F.replace(fold_case_and_accents(column), F.lit(" "), F.lit(""))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return all characters that decompose into a base letter plus marks, and those letters."""
    composed_chars, base_chars = [], []
    for code_point in range(sys.maxunicode + 1):
        if code_point in _HANGUL_SYLLABLES or unicodedata.is_normalized(
            "NFD", chr(code_point)
        ):
            continue
        base = unicodedata.normalize("NFD", chr(code_point))[0]
        if not unicodedata.category(base).startswith("M"):
            composed_chars.append(chr(code_point))
            base_chars.append(base)
    return "".join(composed_chars), "".join(base_chars)


def _decompose_hangul(text: str) -> str:
    def to_char(code_point: str) -> str:
        return f"decode(unhex(hex({code_point})), 'UTF-16BE')"

    index = f"(ascii(c) - {_HANGUL_SYLLABLES.start})"
    lead = to_char(f"{_LEAD_BASE} + {index} DIV {_VOWELS * _TAILS}")
    vowel = to_char(f"{_VOWEL_BASE} + {index} DIV {_TAILS} % {_VOWELS}")
    tail = f"IF({index} % {_TAILS} > 0, {to_char(f'{_TAIL_BASE} + {index} % {_TAILS}')}, '')"
    jamo = (
        f"IF(c RLIKE r'{_HANGUL_SYLLABLE_PATTERN}', concat({lead}, {vowel}, {tail}), c)"
    )
    decomposed = f"array_join(transform(regexp_extract_all({text}, '(?s).', 0), c -> {jamo}), '')"
    return f"IF({text} RLIKE r'{_HANGUL_SYLLABLE_PATTERN}', {decomposed}, {text})"
