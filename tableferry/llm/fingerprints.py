"""Compact fingerprints for estimating the Jaccard similarity of texts, as column expressions.

One-permutation MinHash hashes each shingle once: the high bits select a bin, and each bin keeps its
minimum hash. An empty bin is filled from the first non-empty bin in its own probe sequence
(Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Only a few low
bits of each bin are stored, and the estimate is corrected for random collisions (Li and
Koenig, "b-bit minwise hashing", 2010). No shuffle is required.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_add,
    when,
    xxhash64,
    zip_with,
)


def _apply_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps in order, binding each input to a lambda variable so it is evaluated once."""
    return reduce(transform, steps, array(value))[0]


def _numbers(count: Column | int) -> Column:
    return sequence(lit(0), lit(count) - 1)


@dataclass(frozen=True)
class OnePermutationHasher:
    """One-permutation MinHash with ``bins`` bins of ``bits`` bits each, both powers of two."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        are_powers_of_two = self.bins.bit_count() == self.bits.bit_count() == 1
        if not are_powers_of_two or self.bits > 32 or self.bins * self.bits < 64:
            raise ValueError(
                "Bins and bits must be powers of two that fill whole 64-bit words"
            )

    @property
    def _value_bits(self) -> int:
        return 65 - self.bins.bit_length()

    @property
    def _empty(self) -> int:
        """The sentinel for an empty bin: the maximum value a bin can hold."""
        return (1 << self._value_bits) - 1

    def _is_filled(self, min_hash: Column) -> Column:
        return min_hash.bitwiseAND(self._empty) != self._empty

    def _sorted_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(*(get(words, start + i) for i in range(self.shingle_words)))

        hashes = transform(
            _numbers(greatest(size(words) - self.shingle_words + 1, lit(1))),
            hash_shingle,
        )
        # Add one sentinel per bin so that empty bins also have a minimum hash.
        sentinels = transform(
            _numbers(self.bins),
            lambda i: shiftleft(i.cast("long"), self._value_bits).bitwiseOR(
                self._empty
            ),
        )
        return sort_array(concat(hashes, sentinels))

    def _least_per_bin(self, hashes: Column) -> Column:
        def is_first_in_bin(value: Column, index: Column) -> Column:
            previous_bin = shiftright(get(hashes, index - 1), self._value_bits)
            return ~shiftright(value, self._value_bits).eqNullSafe(previous_bin)

        return F.filter(hashes, is_first_in_bin)

    def _densified(self, bins: Column) -> Column:
        def fill_bin(min_hash: Column, index: Column) -> Column:
            # Double hashing: an odd stride guarantees that the probes visit every bin.
            start = pmod(xxhash64(index), lit(self.bins))
            stride = pmod(xxhash64(index, index), lit(self.bins)).bitwiseOR(1)
            probes = sequence(start, start + stride * (self.bins - 1), stride)
            hit = F.filter(probes, lambda probe: self._is_filled(get_bin(probe)))[0]
            # Rehash to decorrelate the low bits of bins filled from the same source bin.
            return when(self._is_filled(min_hash), min_hash).otherwise(
                xxhash64(get_bin(hit), index)
            )

        def get_bin(probe: Column) -> Column:
            return bins[probe.bitwiseAND(self.bins - 1)]

        return transform(bins, fill_bin)

    def _packed(self, bins: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_word(word_index: Column) -> Column:
            def append_bin(acc: Column, i: Column) -> Column:
                low_bits = bins[word_index * bins_per_word + i].bitwiseAND(
                    (1 << self.bits) - 1
                )
                return shiftleft(acc, self.bits).bitwiseOR(low_bits)

            return aggregate(_numbers(bins_per_word), lit(0).cast("long"), append_bin)

        return transform(_numbers(self.bins // bins_per_word), pack_word)

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint the whole text, lowercased and split on whitespace, as an array of longs.

        A text shorter than one shingle forms a single shingle. Null is treated as empty.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        steps = self._sorted_hashes, self._least_per_bin, self._densified, self._packed
        return _apply_steps(words, *steps)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = (
            sum(1 << i for i in range(0, 64, self.bits)) if self.bits > 1 else -1
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = aggregate(zip_with(left, right, count_mismatches), lit(0), try_add)
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per 64-bit word."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))


def with_fingerprints(
    docs: DataFrame, hasher: OnePermutationHasher = OnePermutationHasher()
) -> DataFrame:
    """Add a ``fingerprint`` column that depends only on ``text``. Null is treated as empty."""
    return docs.withColumn("fingerprint", hasher.fingerprint(col("text")))
