"""Test one-permutation hashing fingerprints against exact Jaccard similarity and naive probing."""

import numpy as np
import pytest

from odograph.llm.arrays import mix64
from odograph.llm.fingerprints import Fingerprinter, to_hex, densify
from odograph.llm.texts import Texts
from tests.llm.corpora import make_documents_df, make_edge_case_df, make_text


def test_densify_fills_empty_bins_from_first_non_empty_probe():
    minima = Fingerprinter(bins=32).bin_minima(
        Texts.of([make_text(size, size) for size in (1, 9, 60)])
    )
    is_empty = minima == 2**64 - 1
    assert is_empty.any(axis=1).all()
    expected = minima.copy()
    for row, bin_index in np.argwhere(is_empty):
        probes = mix64((bin_index << 32) + np.arange(5000)) >> 59
        expected[row, bin_index] = minima[
            row, next(probe for probe in probes if not is_empty[row, probe])
        ]
    assert (densify(minima) == expected).all()


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(spark, bits):
    rows = []
    for size in (10, 2000):
        for jaccard in (0.3, 0.8):
            for seed in range(60):
                tokens = [f"{seed}-{i}" for i in range(size)]
                subset = tokens[: int(jaccard * size)]
                rows.append((size, jaccard, " ".join(tokens), " ".join(subset)))
    fingerprinter = Fingerprinter(bits=bits, shingle_words=1)
    pairs_df = spark.createDataFrame(
        rows, "size int, shared double, one string, other string"
    )
    for column in ("one", "other"):
        pairs_df = fingerprinter.with_fingerprint(pairs_df.coalesce(2), column, column)
    pairs_df = pairs_df.withColumn("likeness", fingerprinter.likeness("one", "other"))
    for _, jaccard, mean_estimate in (
        pairs_df.groupBy("size", "shared").avg("likeness").collect()
    ):
        assert mean_estimate == pytest.approx(jaccard, abs=0.025)


def test_handles_edge_cases_and_empty_input(spark):
    fingerprinter = Fingerprinter()
    docs_df = make_edge_case_df(spark).selectExpr("*", "1 AS fingerprint")
    rows = (
        fingerprinter.with_fingerprint(docs_df)
        .select("text", to_hex("fingerprint"))
        .collect()
    )
    pairs = {((text or "").strip(), hex_digest) for text, hex_digest in rows}
    assert len(rows) == docs_df.count()
    assert (
        len(pairs) == len(dict(pairs)) == len({hex_digest for _, hex_digest in pairs})
    )
    assert {len(hex_digest) for _, hex_digest in pairs} == {256}
    assert fingerprinter.with_fingerprint(make_documents_df(spark, [])).collect() == []
