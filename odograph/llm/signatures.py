"""Signatures that keep only the lowest bits of each minimum hash (Li and König, 2010).

Two such fields also agree by chance, once in 2 ** bits times. The share of equal fields is
corrected for that to give an unbiased estimate of Jaccard similarity.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BitLayout:
    """`fields` minima of `bits` bits each, packed into 64-bit words."""

    fields: int
    bits: int

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.fields < 1
            or self.fields * self.bits % 64
        ):
            raise ValueError(
                "Fields must have 1, 2, 4, 8 or 16 bits and fill whole 64-bit words"
            )

    @property
    def words(self) -> int:
        """The length of a signature."""
        return self.fields * self.bits // 64

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """A signature, as signed words, for each row of `fields` unsigned minima."""
        low = (minima.astype(np.uint64) & (2**self.bits - 1)).reshape(
            len(minima), self.words, -1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(low << shifts, axis=2).astype(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The estimated similarity of a signature to each row of `others`; it may be negative."""
        unequal = (others ^ signature).view(np.uint64)
        folded = reduce(np.bitwise_or, (unequal >> shift for shift in range(self.bits)))
        return self._corrected(
            np.bitwise_count(folded & self._lowest_bits).sum(axis=-1)
        )

    def estimate_column(self, left: Column | str, right: Column | str) -> Column:
        """`estimate` for two columns of signatures."""

        def unequal_fields(one: Column, other: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(one.bitwiseXOR(other), by)
                for by in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mask = F.lit(int(self._lowest_bits.astype(np.int64))).cast("long")
        per_word = F.zip_with(left, right, unequal_fields)
        return self._corrected(
            F.aggregate(per_word, F.lit(0), lambda total, more: total + more)
        )

    @property
    def _lowest_bits(self) -> np.uint64:
        return np.uint64((2**64 - 1) // (2**self.bits - 1))

    def _corrected(self, unequal_fields):
        return 1 - unequal_fields / (self.fields * (1 - 2.0**-self.bits))
