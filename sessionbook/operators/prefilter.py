"""Use a Bloom filter to drop most rows with no match in another table before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, xxhash64

# The broadcast filter holds at most 16 MB of bits, stored as rows of several 64-bit words.
_BLOCKS, _WORDS_PER_BLOCK = 1 << 17, 16


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``keys_df`` (null-safe), plus some false positives.

    Key types must match on both sides. The Bloom filter has a bounded size, so its false positive
    rate grows with the number of keys. An exact join or filter must follow.
    """
    word_exprs = (
        expr(f"bit_or(if(_word = {n}, _bits, 0L))") for n in range(_WORDS_PER_BLOCK)
    )
    bloom_df = (
        _with_bloom_bits(keys_df, keys)
        .groupBy("_block")
        .agg(array(*word_exprs).alias("_words"))
    )
    return (
        _with_bloom_bits(df, keys)
        .join(broadcast(bloom_df), "_block")
        .filter("(_words[_word] & _bits) = _bits")
        .select(*df.columns)
    )


def _with_bloom_bits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a block index, a word index and a mask of three bits, from disjoint parts of the key hash."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    return df.withColumn("_hash", xxhash64(*keys)).selectExpr(
        "*",
        f"{mask_expr} as _bits",
        f"int(shiftright(_hash, 18) & {_WORDS_PER_BLOCK - 1}) as _word",
        f"shiftright(_hash, 32) & {_BLOCKS - 1} as _block",
    )
