"""API key format validation and generation."""

from __future__ import annotations

import secrets
import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is 30 to 40 ASCII letters and digits.
KEY_ALPHABET = string.ascii_letters + string.digits
KEY_LENGTHS = range(30, 41)


def is_well_formed_key(key: Column | str) -> Column:
    """Check whether a string matches the API key format."""
    pattern = rf"^[{KEY_ALPHABET}]{{{KEY_LENGTHS[0]},{KEY_LENGTHS[-1]}}}\z"
    return F.regexp_like(key, F.lit(pattern))


def generate_api_key() -> Column:
    """Generate a new key for every row, using the operating system's secure random source.

    Spark's own random functions are seeded, and therefore predictable. Every evaluation produces
    different keys, so write the column once and issue the stored values. With at least 178 bits
    of entropy, the risk of a collision is negligible.
    """

    @F.arrow_udf("string")
    def generate_keys(batch: pa.Array) -> pa.Array:
        rng = secrets.SystemRandom()
        lengths = rng.choices(KEY_LENGTHS, k=len(batch))
        return pa.array(
            ["".join(rng.choices(KEY_ALPHABET, k=n)) for n in lengths], pa.string()
        )

    return generate_keys.asNondeterministic()(F.lit(True))
