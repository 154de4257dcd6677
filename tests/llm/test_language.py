"""Test the segmentation lattice against brute force, and language identification on held-out texts."""

import math

import numpy as np
import pytest

from odograph.llm import language, queries
from odograph.llm.segmentation import Vocabulary
from tests.llm.corpora import collect_by_doc_id, make_documents_df, make_edge_case_df

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab"]


def enumerate_segmentations(word):
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    segmentations = [
        [head, *tail]
        for head in prefix_ids
        for tail in enumerate_segmentations(word[len(PIECES[head]) :])
    ]
    return segmentations if word else [[]]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            "en",
            "The weather is fine and the children are playing in the garden with their dog",
        ),
        ("ru", "Погода хорошая, и дети играют в саду со своей собакой"),
        ("xx", "12345"),
        (None, "nothing to learn"),
        ("en", None),
    ]
    return language.train(
        spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    )


def test_lattice_marginalizes_over_all_segmentations():
    probs = np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.2])
    texts = [b"a", b"ababbaba", b"bbabab"]
    lattice = Vocabulary(PIECES).lattice(texts)
    log_probs = np.log(probs)[lattice.pieces]
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in texts:
        likelihoods.append(
            sum(math.prod(probs[path]) for path in enumerate_segmentations(word))
        )
        for path in enumerate_segmentations(word):
            np.add.at(expected_counts, path, math.prod(probs[path]) / likelihoods[-1])
    assert np.exp(lattice.log_likelihoods(log_probs)) == pytest.approx(likelihoods)
    assert np.bincount(lattice.pieces, lattice.posteriors(log_probs)) == pytest.approx(
        expected_counts
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir)
    rows = (
        predictions_df.join(queries.read_table(spark, data_dir), "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 100
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.99


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = make_documents_df(
        spark, ["THE GARDENS", "собака играет", "ᚠᚢᚦᚨᚱᚲ", "12 → 😀", "", None]
    )
    docs_df = docs_df.selectExpr("*", "'own' AS score")
    predictions = collect_by_doc_id(model.predict(docs_df))
    assert [predictions[doc_id].lang_pred for doc_id in (0, 1, 3, 4, 5)] == [
        "en",
        "ru",
        "und",
        "und",
        "und",
    ]
    filtered_rows = language.filter_known_languages(
        docs_df, model, min_score=0.9
    ).collect()
    assert sorted(filtered_rows) == sorted(docs_df.where("doc_id < 2").collect())


def test_filter_drops_unknown_languages_and_keeps_atypical_texts_in_known_ones(
    spark, data_dir
):
    # All samples are synthetic, including the gibberish.
    unknown_language_texts = [
        "Sää on kaunis ja lapset leikkivät puutarhassa koiransa kanssa",
        "Pogoda jest piękna, więc dzieci bawią się w ogrodzie ze swoim psem",
        "Погода хорошая, и дети играют в саду со своей собакой",
        "xqzv kjwq zzxk vbnm qwrtp lkjhg",
    ]
    atypical_texts = [
        "The weather is fine and the children are playing in the garden with their dog",
        "This is the letter that Väinämöinen wrote to the mayor of Szczebrzeszyn",
        f"The key to the door is {'xqzvkjw' * 30} and it is in the box",
    ]
    corpus_df = queries.read_table(spark, data_dir)
    trained_model = language.train(corpus_df)
    filtered_df = language.filter_known_languages(
        make_documents_df(spark, unknown_language_texts + atypical_texts), trained_model
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(atypical_texts)
    assert (
        language.filter_known_languages(corpus_df, trained_model).count()
        >= 0.99 * corpus_df.count()
    )


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = make_edge_case_df(spark)
    scores = [row.score for row in model.predict(docs_df).select("score").collect()]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    assert model.predict(make_documents_df(spark, [])).collect() == []
    empty_model = language.train(
        make_documents_df(spark, []).selectExpr("text", "'en' AS lang")
    )
    assert empty_model.predict(docs_df).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
