"""Greedy string tiling against brute force, and the search for leaked benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.llm import queries
from odograph.llm.decontamination import find_leaks, flag_contaminated
from odograph.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    MANY_SHARDS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    make_text,
    words,
)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        pairs = [*zip(pattern[i:], text[j:]), (0, 1)]
        return next(size for size, (left, right) in enumerate(pairs) if left != right)

    while pattern and text:
        positions = [(i, j) for i in range(len(pattern)) for j in range(len(text))]
        i, j = max(positions, key=lambda position: match_length(*position))
        if (size := match_length(i, j)) < min_match:
            break
        tiles.append((i, j, size))
        pattern[i : i + size], text[j : j + size] = "p" * size, "t" * size
    return tiles


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


token_lists = st.lists(st.integers(0, 2), max_size=25)


@settings(max_examples=400, deadline=None)
@given(token_lists, token_lists, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_string_tiling(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == brute_force_tiles(pattern, text, min_match)


def test_long_periodic_texts_are_tiled_quickly():
    assert greedy_string_tiling(
        np.ones(50_000, np.uint64), np.ones(90_000, np.uint64), 4
    ) == [(0, 0, 50_000)]


@pytest.mark.parametrize(
    "settings", [{}, MANY_SHARDS_CONF], ids=["broadcast", "shuffled"]
)
def test_detects_reordered_and_reformatted_items_but_not_fragments(
    spark, configure, settings
):
    configure(settings)
    shared_prefix = words("shared by all items", 8)
    items = [shared_prefix + words(seed, 22) for seed in range(5)] + [
        shared_prefix + words("short", 2)
    ]
    texts = [
        items[0],
        items[1][20:] + ["between"] + items[1][10:20] + ["them"] + items[1][:10],
        [f"“{word.upper()}”," for word in items[2][8:]],
        items[3][13:] + items[3][13:],
        items[4][3:21],
        words("clean", 50),
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{make_text('a', 20)} {' '.join(text)} {make_text('b', 9)}"
            for text in texts
        ],
    )
    items = make_benchmark_df(
        spark, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    )
    leaks = {
        row[:2]: row
        for row in find_leaks(docs_df, items, common_seed_items=2).collect()
    }
    assert {pair: row.coverage for pair, row in leaks.items()} == {
        (0, 0): 1.0,
        (0, 5): 0.8,
        (1, 1): 1.0,
        (1, 5): 0.8,
        (2, 2): 22 / 30,
        (4, 4): 0.6,
    }
    assert list(map(tuple, leaks[1, 1].tiles)) == [
        (0, 42, 10),
        (10, 31, 10),
        (20, 20, 10),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    items = [
        (1, EDGE_CASE_TEXTS[3]),
        (1, EDGE_CASE_TEXTS[3]),
        (2, None),
        (3, "one"),
        (None, "la " * 30),
    ]
    flags = collect_by_doc_id(
        flag_contaminated(make_edge_case_df(spark), make_benchmark_df(spark, items))
    )
    assert flags.keys() == EDGE_CASE_TEXTS.keys()
    leaked_item_ids = {
        doc_id: row.item_ids for doc_id, row in flags.items() if row.contaminated
    }
    assert leaked_item_ids == {3: [1], 4: [1], 9: []}
    assert (
        find_leaks(make_edge_case_df(spark), make_benchmark_df(spark, [])).collect()
        == []
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_job_flags_all_verbatim_matches_and_few_documents_overall(spark, data_dir):
    items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, data_dir).collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = collect_by_doc_id(
        queries.benchmark_leaks(spark, data_dir).where("contaminated")
    ).keys()
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(docs)
    )
