"""Small synthetic corpora and helpers for the tests."""

import random

from odograph.llm.corpus import SHARD_BYTES_CONF_KEY
from odograph.operators.joins import MAX_BROADCAST_SETTING

# Force a small corpus to split into many shards and use shuffle joins.
MANY_SHARDS_CONF = {SHARD_BYTES_CONF_KEY: 3000, MAX_BROADCAST_SETTING: 100}

_SYLLABLES = (
    "an",
    "ber",
    "ci",
    "do",
    "él",
    "fu",
    "ga",
    "hin",
    "jo",
    "ka",
    "lü",
    "mor",
    "ne",
    "ño",
)
_CLASHING_COLUMNS = (
    "shard",
    "key",
    "row",
    "start",
    "length",
    "score",
    "spans",
    "kept",
    "blob",
)


def words(seed, count):
    """Generate random words. Different seeds are very unlikely to produce the same sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(words(seed, count))


def make_documents_df(spark, texts):
    """Create a documents DataFrame from an id-to-text dict, or a list of texts with ids from 0."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


EDGE_CASE_TEXTS = {
    -(2**63): make_text("least", 70),
    -5: None,
    0: "",
    1: " \t\n\r ",
    2: "one",
    3: make_text("twice", 80),
    4: make_text("twice", 80),
    5: "a" * 9000,
    6: "\x00" * 300 + "😀 日本語 " * 40,
    7: make_text("long", 40_000),
    8: "z " + make_text("greater", 30),
    9: "la " * 400,
    2**63 - 1: make_text("least", 70),
}


def make_edge_case_df(spark):
    """Return `EDGE_CASE_TEXTS` plus a duplicate row, a duplicate id, a null id and conflicting column names."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (3, EDGE_CASE_TEXTS[3]),
        (8, "a lesser text"),
        (None, "no id"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return docs_df.selectExpr(
        "*", *(f"'other' AS {name}" for name in _CLASHING_COLUMNS)
    )


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
