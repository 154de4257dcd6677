"""Document fingerprints using one-permutation MinHash with optimal densification.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash. An empty bin
copies the first non-empty bin in its probe sequence, which is the same for all documents
(Shrivastava, 2017). The low-order bits of each bin are packed into the fingerprint.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.signatures import BitLayout
from odograph.llm.tasks import with_text_columns
from odograph.llm.texts import Texts, to_list_array

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints (default 128 bytes) of lowercased shingles of `shingle_words` words."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def with_fingerprint(
        self, df: DataFrame, input_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace `output_col` with the fingerprint of `input_col`, as an array of longs.

        A text shorter than a shingle is treated as a single shingle. Null, empty and blank texts
        share one fingerprint that is dissimilar to all others. The fingerprint depends only on the
        text, so equal texts have equal fingerprints. Empty input gives an empty result.
        """
        layout = BitLayout(self.bins, self.bits)

        def compute_fingerprints(texts: Texts) -> list[pa.Array]:
            # Rehash per bin so that chance collisions are independent across copies of one bin.
            fields = arrays.mix64(
                densify(self.bin_minima(texts)) ^ arrays.mix64(np.arange(self.bins))
            )
            return [
                to_list_array(
                    layout.pack(fields).ravel(), np.full(len(texts), layout.words)
                )
            ]

        return with_text_columns(
            df, {output_col: "array<long>"}, compute_fingerprints, input_col
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints; 0 if either is null."""
        return F.greatest(
            BitLayout(self.bins, self.bits).estimate_column(left, right), F.lit(0.0)
        )

    def bin_minima(self, texts: Texts) -> np.ndarray:
        """Return the minimum shingle hash per text and bin."""
        hashes, counts = texts.lower().words().shingles(self.shingle_words)
        bins = (((hashes >> 32) * self.bins) >> 32).astype(int)
        minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima.ravel(), arrays.group_indices(counts) * self.bins + bins, hashes >> 1
        )
        minima[counts == 0] = 0
        return minima


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
    dense = minima.copy()
    is_filled = minima != _EMPTY_BIN
    (rows, bins), num_attempts = np.nonzero(~is_filled), 0
    while len(rows):
        attempts = num_attempts + np.arange(
            min(num_attempts, _PROBE_BATCH_SIZE // len(rows)) + 1
        )
        hashes = arrays.mix64((bins << 32)[:, None] + attempts)
        probes = (((hashes >> 32) * minima.shape[1]) >> 32).astype(int)
        source_bins = probes[
            np.arange(len(rows)), is_filled[rows[:, None], probes].argmax(axis=1)
        ]
        dense[rows, bins] = minima[rows, source_bins]
        still_empty = ~is_filled[rows, source_bins]
        rows = rows[still_empty]
        bins = bins[still_empty]
        num_attempts = num_attempts + len(attempts)
    return dense


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
