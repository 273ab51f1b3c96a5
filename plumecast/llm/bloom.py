"""Split rows with a blocked Bloom filter, using only DataFrame functions.

Each key sets a few bits of one 64-bit word (Putze et al., 2007), so the filter is a two-column table of at most
`MAX_WORDS` rows that is probed with a broadcast join.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

MAX_WORDS = 2**20

_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4
# Above this many keys per word, most non-matching keys would be false positives.
_FULL_WORD = 32


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may be in `keys_df` and rows whose keys definitely are not.

    `keys_df` must be materialized. Null is treated as a regular key. If there are too many keys for the filter
    to be selective, every row is returned as a possible match.
    """
    num_keys = keys_df.count()
    if num_keys > _FULL_WORD * MAX_WORDS:
        return df, df.limit(0)
    word_index = pmod(
        xxhash64(*keys),
        lit(min(max(1, math.ceil(num_keys / _KEYS_PER_WORD)), MAX_WORDS)),
    )
    positions = (
        pmod(xxhash64(lit(seed), *keys), lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
