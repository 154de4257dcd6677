"""Tests for Viterbi decoding and for toxicity scoring of obfuscated and held-out text."""

import random
from itertools import product

import pytest

from odograph.llm import queries, toxicity
from odograph.llm.deobfuscation import lattice
from odograph.llm.texts import Texts
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    make_text,
)

# The insults and their deliberately obfuscated spellings are synthetic test data.
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "$tuuuup!d": "stupid",
    "s.t.u.p.1.d": "stupid",
    "f00000l": "fool",
    "id*ot": "idiot",
}


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    insults = sorted(set(OBFUSCATED_WORDS.values()))
    phrases = [
        rng.choice(insults) if doc_id % 4 == 0 else "an mp3 in 2024"
        for doc_id in range(240)
    ]
    texts = [
        f"{make_text(doc_id, 15)} {phrase} {make_text(-doc_id, 15)}"
        for doc_id, phrase in enumerate(phrases)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (999, 1)]
    return toxicity.train(
        make_documents_df(spark, texts),
        create_labels_df(spark, labels + edge_case_labels),
    )


def test_deobfuscator_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = ["an mp3 in 2024!", "ber ci, do.", "", "i", "d", "i"]
    restored = model.deobfuscator.restore(Texts.of([*OBFUSCATED_WORDS, *plain_texts]))
    assert restored.array.to_pylist() == [*OBFUSCATED_WORDS.values(), *plain_texts]


@pytest.mark.parametrize(
    "word", [b"1d10t", b"b3rrr c1", b"f.u.6.4", b"m00r*n3", b"h!!!n@"]
)
def test_viterbi_finds_minimum_cost_path(model, word):
    costs = {}
    for path in product(*lattice(word)):
        candidate = b"".join(part for part, _ in path)
        cost = (
            sum(cost for _, cost in path)
            + model.deobfuscator.read(0, candidate + b" ")[1]
        )
        costs[candidate] = min(cost, costs.get(candidate, cost))
    assert costs[model.deobfuscator.decode(word)] == pytest.approx(min(costs.values()))


def test_obfuscated_and_plain_insults_get_the_same_score(spark, model):
    words = [*OBFUSCATED_WORDS, *OBFUSCATED_WORDS.values(), "friend"]
    results = collect_by_doc_id(
        model.score(
            make_documents_df(
                spark, [f"{make_text('new', 30)} {word}" for word in words]
            )
        )
    )
    scores = [results[doc_id].score for doc_id in range(len(words))]
    assert scores[:6] == scores[6:12] and min(scores[:12]) > 0.5 and scores[12] < 0.1


def test_non_ascii_insults_are_deobfuscated_and_scored(spark):
    # These insults and their obfuscated spellings are synthetic test data.
    obfuscated_words = {
        "r é e u x": "réeux",
        "réééeux": "réeux",
        "R.É.Ê": "réê",
        "ж у р б": "журб",
        "жуууурб": "журб",
        "щюююк": "щююк",
    }
    insults = sorted(set(obfuscated_words.values()))
    train_texts = [
        f"{make_text(doc_id, 30)} {'' if doc_id % 3 else insults[doc_id % 4]}"
        for doc_id in range(240)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(240)]
    )
    model = toxicity.train(make_documents_df(spark, train_texts), labels_df)
    eval_texts = [
        *obfuscated_words,
        *obfuscated_words.values(),
        "“r é e u x”",
        "él 😀😀😀 lüño",
    ]
    results = collect_by_doc_id(
        model.score(make_documents_df(spark, eval_texts), with_restored=True)
    )
    restored = [results[doc_id].restored for doc_id in range(len(eval_texts))]
    assert restored == [
        *obfuscated_words.values(),
        *obfuscated_words.values(),
        "“réeux”",
        eval_texts[-1],
    ]
    assert all(
        results[doc_id].score == results[doc_id + 6].score > 0.5 for doc_id in range(6)
    )


def test_held_out_recall_and_precision_are_at_least_90_percent(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = make_edge_case_df(spark)
    rows = model.score(docs_df, with_restored=True).collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score < 0.3 for row in rows)
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    untrained_model = toxicity.train(
        make_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert {
        round(row.score, 2) for row in untrained_model.score(docs_df).collect()
    } == {0.1}
    assert model.score(make_documents_df(spark, [])).collect() == []
