"""A Bloom filter of a few 64-bit words, small enough to store in every row. Each value sets three bits in one word."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    lit,
    pmod,
    size,
    transform,
)


def of(values: Column, n_words: int) -> Column:
    """Build a Bloom filter from an array column."""

    def build_word(index: Column) -> Column:
        word_values = F.filter(
            values, lambda value: _word_index(value, lit(n_words)) == index
        )
        return aggregate(
            word_values,
            lit(0).cast("bigint"),
            lambda acc, value: acc.bitwiseOR(_bit_mask(value)),
        )

    return transform(lit(list(range(n_words))), build_word)


def might_contain(words: Column, value: Column) -> Column:
    """Test whether the value may be in the filter. False positives are possible; false negatives are not."""
    return get(words, _word_index(value, size(words))).bitwiseAND(
        _bit_mask(value)
    ) == _bit_mask(value)


def _word_index(value: Column, n_words: Column) -> Column:
    return pmod(F.hash(value), n_words)


def _bit_mask(value: Column) -> Column:
    one = lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, F.hash(value, lit(seed))) for seed in range(3)
    )
    return bit1.bitwiseOR(bit2).bitwiseOR(bit3)
