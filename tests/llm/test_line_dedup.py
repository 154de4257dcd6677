"""Test banded edit distance and line deduplication against brute force."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.llm.edit_distance import bounded_levenshtein
from odograph.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from tests.llm.corpora import (
    MANY_SHARDS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    levenshtein,
    make_edge_case_df,
    make_text,
)


def brute_force_line_dedup(texts, max_edits=2, min_chars=24):
    seen_lines, results = [], {}
    for doc_id in sorted(texts):
        lines, removed_indices, near_duplicate_count = (
            (texts[doc_id] or "").split("\n"),
            [],
            0,
        )
        for index, line in enumerate(lines):
            candidates = [
                other for other in seen_lines if min(len(other), len(line)) >= min_chars
            ]
            is_near_duplicate = any(
                bounded_levenshtein(line, other, max_edits) <= max_edits
                for other in candidates
            )
            if line.strip() and (is_near_duplicate or line in seen_lines):
                removed_indices.append(index)
                near_duplicate_count += line not in seen_lines
            seen_lines += [line] * bool(line.strip())
        text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id] = (
            doc_id,
            text,
            len(lines),
            removed_indices,
            near_duplicate_count,
        )
    return results


def outcome(df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_doc_id(df).items()}


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "ß", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_bounded_levenshtein_is_exact_up_to_limit(left, right, limit):
    assert bounded_levenshtein(left, right, limit) == min(
        levenshtein(left, right), limit + 1
    )


@pytest.mark.parametrize("max_edits", [2, 3])
def test_near_duplicate_line_removal_matches_brute_force(spark, configure, max_edits):
    configure(MANY_SHARDS_CONF)
    rng = random.Random(max_edits)
    base_lines = [
        "",
        " " * 30,
        "ab" * 13,
        *(make_text(seed, 9)[: 20 + seed] for seed in range(30)),
    ]
    texts = {
        doc_id: "\n".join(
            add_typos(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(9)
        )
        for doc_id in rng.sample(range(300), 50)
    }
    expected = brute_force_line_dedup(texts, max_edits)
    assert sum(row[-1] for row in expected.values()) > 50
    assert (
        outcome(remove_repeated_lines(make_documents_df(spark, texts), max_edits))
        == expected
    )


def test_splitting_hot_keys_from_templated_lines_preserves_matches(spark):
    rng = random.Random(5)

    def make_line():
        order_number = "".join(rng.choices("01234é", k=rng.randint(6, 7)))
        return f"Your order {order_number} has been sent and will arrive soon"

    texts = {doc_id: "\n".join(make_line() for _ in range(6)) for doc_id in range(30)}
    expected = brute_force_line_dedup(texts)
    assert 10 < sum(row[-1] for row in expected.values()) < 150
    assert (
        outcome(remove_repeated_lines(make_documents_df(spark, texts), crowded_key=25))
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert outcome(
        remove_repeated_lines(make_edge_case_df(spark))
    ) == brute_force_line_dedup(EDGE_CASE_TEXTS)
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, "a\nb", 3, "x"),
        (2, "b\n\ncé", 5, "y"),
        (3, "a\n \nb", 5, "z"),
        (4, None, 9, None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id int, text string, n_chars long, lines string"
    )
    actual = sorted(map(tuple, deduplicate_lines(docs_df).collect()))
    assert actual == [rows[0], (2, "\ncé", 3, "y"), rows[3]]
