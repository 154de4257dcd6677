"""Test MinHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from odograph.llm import minhash, queries
from odograph.llm.minhash import MinHashScheme, group_near_duplicates
from odograph.llm.texts import Texts
from tests.llm.corpora import (
    MANY_SHARDS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    words,
)


def brute_force_clusters(texts, scheme):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - scheme.shingle_words + 1, 1) if tokens else 0)
        shingles[doc_id] = {
            tuple(tokens[start : start + scheme.shingle_words]) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        intersection_size = len(shingles[left] & shingles[right])
        union_size = len(shingles[left] | shingles[right])
        if (
            intersection_size
            and 100 * intersection_size >= scheme.min_percent * union_size
        ):
            merged_roots = roots[left], roots[right]
            roots = {
                key: min(merged_roots) if root in merged_roots else root
                for key, root in roots.items()
            }
    return {
        key: (key, len(shingles[key]), root, key == root) for key, root in roots.items()
    }


def outcome(df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_doc_id(df).items()}


@pytest.mark.parametrize("block_documents", [2048, 36, 7])
def test_clusters_of_incrementally_edited_copies_match_brute_force(
    spark, configure, block_documents
):
    configure(MANY_SHARDS_CONF)
    rng = random.Random(3)
    versions = [words("one", 120), words("other", 90)]
    for seed in range(70):
        version = list(rng.choice(versions))
        for word in words(seed, rng.choice([0, 1, 1, 2, 3, 4, 5])):
            version[rng.randrange(len(version))] = word
        versions.append(version)
    texts = dict(zip(rng.sample(range(500), len(versions)), map(" ".join, versions)))
    scheme = MinHashScheme(shingle_words=3, min_percent=85)
    expected = brute_force_clusters(texts, scheme)
    assert 5 < sum(row[3] for row in expected.values()) < 50
    assert (
        outcome(
            group_near_duplicates(
                make_documents_df(spark, texts), scheme, block_documents
            )
        )
        == expected
    )


def test_splitting_oversized_buckets_from_templated_documents_preserves_clusters(spark):
    rng = random.Random(7)
    template = words("template", 150)
    texts = []
    for seed in range(45):
        suffix = words(seed, rng.choice([8, 14, 17, 20, 30, 30]))
        texts += [template + suffix] + [template + suffix[:-3]] * (seed % 9 == 0)
    texts = dict(zip(rng.sample(range(500), len(texts)), map(" ".join, texts)))
    scheme = MinHashScheme(shingle_words=3, min_percent=85)
    with patch.object(
        minhash, "_split_crowds", wraps=minhash._split_crowds
    ) as split_spy:
        result_df = group_near_duplicates(
            make_documents_df(spark, texts), scheme, block_documents=7
        )
    assert split_spy.called and outcome(result_df) == brute_force_clusters(
        texts, scheme
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words_a, words_b = words(1, 102), words(2, 102)
    texts = [
        *map(" ".join, (words_a, words_a[:87], words_b, words_b[:86])),
        "Aé  b",
        "aé\tB",
        "aÉ b",
    ]
    groups = collect_by_doc_id(
        group_near_duplicates(make_documents_df(spark, texts), MinHashScheme(3, 85))
    )
    assert [groups[doc_id].component_id for doc_id in range(7)] == [0, 0, 2, 3, 4, 4, 6]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    scheme = MinHashScheme(shingle_words=1, bits=bits)
    estimates = []
    for seed in range(60):
        tokens = [f"{seed}-{i}" for i in range(200)]
        sketch = scheme.sketch(
            Texts.of([" ".join(tokens[:150]), " ".join(tokens[50:])])
        )
        estimates.append(scheme.layout.estimate(*np.array(sketch[-1].to_pylist())))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert np.std(estimates) < 0.06


def test_handles_edge_cases_and_empty_input(spark):
    assert outcome(
        group_near_duplicates(make_edge_case_df(spark))
    ) == brute_force_clusters(EDGE_CASE_TEXTS, MinHashScheme())
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    texts = {
        row.doc_id: row.text for row in queries.read_table(spark, small_dir).collect()
    }
    assert outcome(queries.near_duplicates(spark, small_dir)) == brute_force_clusters(
        texts, MinHashScheme(3, 85)
    )
