"""Seeded, key-based randomness.

Splits, folds and random baselines are functions of the member key rather than
of row position, so they do not change with partitioning, row order or retries.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _hex8_value(text: Column) -> Column:
    """The first 8 hex digits of the MD5 of ``text`` as a non-negative integer (double)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")


def unit_hash(salt: str, key: Column | str) -> Column:
    """u(salt, key): the first 8 hex digits of md5('<salt>:<key>') over 2^32, in [0, 1)."""
    key = F.col(key) if isinstance(key, str) else key
    return _hex8_value(F.concat(F.lit(f"{salt}:"), key.cast("string"))) / TWO_POW_32


def text_hash_mod(text: str, mod: int = 997) -> int:
    """The MD5 of ``text`` read as a 128-bit integer, modulo ``mod`` (driver-side, per config)."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest(), 16) % mod


def random_seed(k: int, model: str, base_seed: int = 42, offset: int = 10000) -> int:
    """Seed of the random-targeting baseline of one grid configuration."""
    return base_seed + offset + 31 * int(k) + text_hash_mod(model)


def seeded_normal(seed: int | Column, key: Column | str) -> Column:
    """A standard normal draw per key by Box-Muller on two seeded hash uniforms."""
    key = F.col(key) if isinstance(key, str) else key
    seed_txt = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    k = key.cast("string")
    a = _hex8_value(F.concat(seed_txt, F.lit(":1:"), k))
    b = _hex8_value(F.concat(seed_txt, F.lit(":2:"), k))
    u1 = (a + F.lit(0.5)) / TWO_POW_32
    u2 = (b + F.lit(0.5)) / TWO_POW_32
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
