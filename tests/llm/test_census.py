"""Test single-level and multi-level distributed duplicate key counting against local counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from odograph.llm import arrays, line_dedup, suffix_dedup
from odograph.llm.census import DistributedKeyCounter
from odograph.llm.corpus import (
    DEFAULT_FAN_IN,
    FAN_IN_CONF_KEY,
    DEFAULT_SHARD_BYTES,
    SHARD_BYTES_CONF_KEY,
    ShardedCorpus,
)
from tests.llm.corpora import collect_by_doc_id, make_documents_df, make_text

TEXTS = [
    f"everywhere {make_text(seed % 50, 3)} {make_text(-seed, 9)}" for seed in range(120)
] + ["", None]
ABOUT_TWENTY_SHARDS_CONF = {SHARD_BYTES_CONF_KEY: 1000}


@pytest.fixture
def word_keys():
    def extract_keys(shard):
        words = shard.texts.words()
        return {
            "key": words.hashes,
            "doc_id": shard.doc_ids[arrays.group_indices(words.counts)],
        }

    return extract_keys


@pytest.mark.parametrize("fan_in", [DEFAULT_FAN_IN, 5, 3])
def test_returns_count_and_min_doc_id_for_repeated_words(
    spark, configure, word_keys, fan_in
):
    configure(ABOUT_TWENTY_SHARDS_CONF | {FAN_IN_CONF_KEY: fan_in})
    result_df = ShardedCorpus(make_documents_df(spark, TEXTS)).map_repeated(
        word_keys,
        lambda shard, repeated: pa.table(repeated).drop_columns("key"),
        "doc_id long, least_doc_id long, total long",
        least={"doc_id": np.int64},
    )
    occurrences = [
        (word, doc_id)
        for doc_id, text in enumerate(TEXTS)
        for word in (text or "").split()
    ]
    counts = Counter(word for word, _ in occurrences)
    min_doc_ids = dict(reversed(occurrences))
    expected = [
        (doc_id, min_doc_ids[word], counts[word])
        for word, doc_id in occurrences
        if counts[word] > 1
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_hot_key_does_not_exceed_fan_in_per_task(spark, configure, word_keys):
    configure(ABOUT_TWENTY_SHARDS_CONF)
    corpus = ShardedCorpus(make_documents_df(spark, TEXTS))
    counter = DistributedKeyCounter.of(corpus.count, 5, {})
    partial_counts_df = corpus.map(
        lambda shard: counter.report(shard.number, word_keys(shard)), counter.schema
    )
    assert corpus.count > 15 and counter.levels == 2
    for messages_df in (partial_counts_df, counter.relayed(partial_counts_df, 1)):
        assert (
            max(Counter(message.shard for message in messages_df.collect()).values())
            <= 5
        )


@pytest.mark.parametrize(
    ("size", "levels"), [(1, 1), (2**36, 1), (2**36 + 1, 2), (2**50, 2)]
)
def test_needs_at_most_two_levels_up_to_a_petabyte(size, levels):
    num_shards = -(-size // DEFAULT_SHARD_BYTES)
    counter = DistributedKeyCounter.of(num_shards, DEFAULT_FAN_IN, {})
    assert (
        counter.levels == levels
        and counter.width <= DEFAULT_FAN_IN
        and counter.width**levels >= num_shards
    )


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="at least 2"):
        DistributedKeyCounter.of(10, 1, {})


@pytest.mark.parametrize(
    "remove",
    [
        line_dedup.remove_repeated_lines,
        suffix_dedup.remove_repeated_bytes,
    ],
)
def test_result_is_independent_of_level_count(spark, configure, remove):
    docs_df = make_documents_df(
        spark,
        [f"{make_text(i, 20)}\n{make_text('shared', 60)} {i % 3}" for i in range(12)],
    )
    single_level_result = collect_by_doc_id(remove(docs_df))
    configure({SHARD_BYTES_CONF_KEY: 1200, FAN_IN_CONF_KEY: 3})
    assert collect_by_doc_id(remove(docs_df)) == single_level_result


@pytest.mark.parametrize(
    ("expected_keys", "fan_in"),
    [(1, DEFAULT_FAN_IN), (1500, 5), (2**62, DEFAULT_FAN_IN)],
)
def test_hash_prefix_filter_keeps_all_repeated_keys(
    spark, configure, word_keys, expected_keys, fan_in
):
    configure(ABOUT_TWENTY_SHARDS_CONF | {FAN_IN_CONF_KEY: fan_in})
    result_df = ShardedCorpus(make_documents_df(spark, TEXTS)).map_repeated(
        word_keys,
        lambda shard, repeated: pa.table(repeated).drop_columns("key"),
        "doc_id long, total long",
        expected_keys=expected_keys,
    )
    occurrences = [
        (word, doc_id)
        for doc_id, text in enumerate(TEXTS)
        for word in (text or "").split()
    ]
    counts = Counter(word for word, _ in occurrences)
    expected = [
        (doc_id, counts[word]) for word, doc_id in occurrences if counts[word] > 1
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("fan_in", [DEFAULT_FAN_IN, 5])
def test_returns_only_keys_with_all_flags_across_occurrences(
    spark, configure, word_keys, fan_in
):
    configure(ABOUT_TWENTY_SHARDS_CONF | {FAN_IN_CONF_KEY: fan_in})
    corpus = ShardedCorpus(make_documents_df(spark, TEXTS))
    counter = corpus.census(flags=3)

    def emit_flagged_keys(shard):
        keys = word_keys(shard)
        flags = (keys["doc_id"] == 7) + 2 * (keys["doc_id"] == 57)
        return counter.report(shard.number, keys | {"flags": flags})

    def get_matching_doc_ids(shard, messages):
        return pa.table(
            {"doc_id": counter.keep_repeated(word_keys(shard), messages)["doc_id"]}
        )

    responses_df = counter.answers(corpus.map(emit_flagged_keys, counter.schema))
    result_df = corpus.map_with(responses_df, get_matching_doc_ids, "doc_id long")
    shared_words = set(TEXTS[7].split()) & set(TEXTS[57].split())
    occurrences = [
        (word, doc_id)
        for doc_id, text in enumerate(TEXTS)
        for word in (text or "").split()
    ]
    assert sorted(result_df.collect()) == [
        (doc_id,) for word, doc_id in occurrences if word in shared_words
    ]
