"""Tests for suffix sorting and exact substring deduplication against brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.llm import queries
from odograph.llm.corpus import SHARD_BYTES_CONF_KEY, ShardedCorpus
from odograph.llm.suffix_dedup import remove_repeated_bytes
from odograph.llm.suffix_sort import DIFFERENCE_COVER, COVER_PERIOD, iter_sorted_buckets
from tests.llm.corpora import (
    MANY_SHARDS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    make_text,
)


def brute_force_suffix_dedup(texts, min_bytes):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            retained_bytes,
        )
    return results


def outcome(result_df):
    return {
        doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 40, b"\0" * 70]), max_size=14
    )
)
def test_sorted_buckets_concatenate_to_suffix_array(parts):
    text = b"".join(parts)
    buckets = iter_sorted_buckets(
        np.frombuffer(text, np.uint8), np.arange(len(text)), 16
    )
    suffix_array = [position for bucket in buckets for position in bucket]
    assert suffix_array == sorted(range(len(text)), key=lambda start: text[start:])


@pytest.mark.parametrize("min_bytes, crowded_anchor", [(100, 1000), (100, 2), (9, 5)])
def test_overlapping_excerpts_match_brute_force(
    spark, configure, min_bytes, crowded_anchor
):
    configure(MANY_SHARDS_CONF)
    rng = random.Random(1)
    source = make_text("source", 300) + "abc" * 90
    texts = {}
    for doc_id in rng.sample(range(1000), 40):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        excerpts = [source[start : start + rng.randint(80, 220)] for start in starts]
        texts[doc_id] = make_text(doc_id, 5).join(excerpts)
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, texts), min_bytes, crowded_anchor
    )
    assert outcome(deduplicated_df) == brute_force_suffix_dedup(texts, min_bytes)


def test_duplicate_spans_require_100_bytes_and_do_not_cross_document_boundaries(spark):
    shared_text = random.Random(2).randbytes(50).hex()
    texts = [
        f"<{shared_text}>",
        f"[{shared_text}]",
        f"({shared_text[:99]})",
        shared_text[:60],
        shared_text[60:],
    ]
    results = outcome(remove_repeated_bytes(make_documents_df(spark, texts)))
    assert [results[doc_id][1] for doc_id in range(5)] == [[], [(1, 101)], [], [], []]
    assert results[1][2] == b"[]"


def test_handles_edge_cases_and_empty_input(spark):
    assert outcome(
        remove_repeated_bytes(make_edge_case_df(spark))
    ) == brute_force_suffix_dedup(EDGE_CASE_TEXTS, 100)
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []


def test_repeated_bytes_job_matches_brute_force(spark, small_dir):
    texts = {
        row.doc_id: row.text for row in queries.read_table(spark, small_dir).collect()
    }
    expected = {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_suffix_dedup(
            texts, 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_bytes(spark, small_dir).collect())) == expected
    )


@pytest.mark.parametrize("crowded_anchor", [1000, 5])
def test_duplicated_text_produces_few_side_input_rows_per_document(
    spark, configure, monkeypatch, crowded_anchor
):
    configure({SHARD_BYTES_CONF_KEY: 100_000})
    side_inputs = []
    original_map_with = ShardedCorpus.map_with

    def map_with_spy(corpus, side_df, *args):
        side_inputs.append(side_df)
        return original_map_with(corpus, side_df, *args)

    monkeypatch.setattr(ShardedCorpus, "map_with", map_with_spy)
    texts = {doc_id: f"{doc_id} {make_text('copied', 400)}" for doc_id in range(60)}
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, texts), crowded_anchor=crowded_anchor
    )
    assert outcome(deduplicated_df) == brute_force_suffix_dedup(texts, 100)
    assert side_inputs[-1].count() < 5 * len(texts)
