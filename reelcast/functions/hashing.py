"""Deterministic sampling by key hash. Results are stable across task retries, repartitioning and table growth."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

N_FOLDS = 10
FOLD_SEED = 42


def hashed_fold(key: Column, n_folds: int = N_FOLDS, seed: int = FOLD_SEED) -> Column:
    """Assign a fold from 0 to ``n_folds`` - 1 based only on the key and the seed."""
    return (_hash32(key, str(seed)) % n_folds).cast("int")


def uniform_draw(key: Column, salt: str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    return _hash32(key, salt) / float(2**32)


def _hash32(key: Column, salt: str) -> Column:
    """Return a 32-bit hash of the salted key. Uses MD5 so that other tools can reproduce it."""
    digest = md5(concat(lit(f"{salt}:"), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")
