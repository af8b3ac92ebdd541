"""Deterministic hash-based splits and samples that depend only on a key and a seed.

Results are unaffected by input order, partitioning and task retries.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quote
from tablewright.sources.sizing import limit_partitions

SEED = 42
TRAIN_FRACTION = 0.6


def is_training(key: str, share: float = TRAIN_FRACTION, seed: int = SEED) -> str:
    """Return a SQL predicate that assigns about ``share`` of all keys to the training set.

    A key is selected if the first eight hex digits of the MD5 of ``<seed>|<key>``, divided by 2^32,
    are below ``share``. Fixed-width hex sorts in numeric order, so a string comparison suffices.
    """
    if not 0 < share < 1:
        raise ValueError(f"the training share must lie between 0 and 1, got {share}")
    cutoff = min(math.ceil(share * 2**32), 2**32 - 1)
    return f"md5(concat_ws('|', '{seed:d}', string({quote(key)}))) < '{cutoff:08x}'"


def split(
    df: DataFrame, key: str | None, share: float = TRAIN_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split into disjoint training and test sets, keeping rows with the same key together.

    If the table has no key, pass ``None`` to hash the entire row instead.
    """
    if key is None:
        keyed_df = df.selectExpr("*", "to_json(struct(*)) AS _content")
        train, test = split(keyed_df, "_content", share, seed)
        return train.drop("_content"), test.drop("_content")
    train_predicate = is_training(key, share, seed)
    return df.filter(train_predicate), df.filter(f"NOT ({train_predicate})")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, taking the lowest hashes of a unique key."""
    key_hash = F.expr(f"xxhash64({seed:d}, {quote(key)})")
    return limit_partitions(df).orderBy(key_hash, quote(key)).limit(n)
