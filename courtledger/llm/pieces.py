"""Pre-tokenization for byte-level vocabularies. Tokens never cross a piece boundary.

A piece is an English contraction, a run of whitespace, or a run of letters, numerals or other
characters with an optional leading space. Regex engines disagree on recently added characters, so
the letter and numeral classes are built explicitly from Arrow's Unicode tables.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtledger.llm.arrays import merge_intervals

# The characters with the Unicode property White_Space.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SURROGATES = range(0xD800, 0xE000)


@cache
def piece_pattern() -> re.Pattern[str]:
    """Return the pre-tokenization regex, which matches one piece at a time."""
    code_points = np.delete(np.arange(sys.maxunicode + 1), _SURROGATES)
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    letters = _to_regex_ranges(code_points[np.asarray(pc.utf8_is_alpha(characters))])
    numerals = _to_regex_ranges(code_points[np.asarray(pc.utf8_is_numeric(characters))])
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numerals}]+"
        f"| ?[^{_WHITESPACE_CHARS}{letters}{numerals}]+|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
    )


def _to_regex_ranges(code_points: np.ndarray) -> str:
    intervals = zip(*merge_intervals(code_points, code_points + 1))
    return "".join(f"{chr(start)}-{chr(end - 1)}" for start, end in intervals)
