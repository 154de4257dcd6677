"""Test token ids against the reference tokenizer, NNLS optimality and sequence packing round trips."""

import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from odograph.llm import packing, packing_plan, queries
from odograph.llm.arrays import concat_ranges
from odograph.llm.texts import Texts, WordCache
from odograph.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_df,
    make_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aJİΣé1.,'s \n\0\x1c\x85\xa0̌日😀",
    "<|endoftext|>",
    "'ll",
    "word.",
    "Ja",
    "aß,",
    "a÷.",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(packing.TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module", params=[packing.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(Texts.of(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(WordCache, "SLOT_BITS", 3)
    monkeypatch.setattr(WordCache, "CAPACITY", 400)
    encoder = Encoder(get_tokenizer_path(packing.TOKENIZER_FILE))
    for text in (make_text(seed % 3, 40) for seed in range(12)):
        assert encoder.encode(Texts.of([text]))[0].tolist() == ids_of(text)[:-1]


def test_nnls_solution_satisfies_optimality_conditions():
    counts = np.append(0, np.random.default_rng(0).integers(0, 9000, 24))
    combinations = packing_plan.enumerate_combinations(24, 3)
    assert (
        len(combinations) == round((24 + 3) ** 2 / 12)
        and (combinations.sum(axis=1) == 24).all()
    )
    matrix = np.array([np.bincount(sizes, minlength=25)[1:] for sizes in combinations])
    selected, repeat_counts = packing_plan.solve_nnls(combinations, counts)
    gradient = matrix @ (counts[1:] - repeat_counts @ matrix[selected])
    assert (
        repeat_counts.min() > 0
        and gradient.max() < 0.25
        and abs(gradient[selected]).max() < 1e-6
    )


@pytest.mark.parametrize("window, pieces", [(4096, 200_000), (1000, 5000), (16, 300)])
def test_packing_plan_fills_windows_without_overflow(window, pieces):
    lengths = (np.random.default_rng(1).lognormal(-1.7, 1, pieces) * window).astype(
        int
    ) % window
    histogram = np.bincount(lengths + 1, minlength=window + 1)
    lengths = np.repeat(np.arange(window + 1), histogram)
    sequence_ids = packing_plan.build_packing_plan(histogram).sequence_ids(
        lengths, concat_ranges(0, histogram)
    )
    sequence_lengths = np.bincount(sequence_ids, lengths)
    assert (
        0 < sequence_lengths.min()
        and sequence_lengths.max() <= window
        and sequence_lengths.mean() > 0.985 * window
    )


def test_round_trips_edge_cases_and_handles_empty_input(spark, ids_of):
    packed_df = packing.pack_pieces(
        packing.tokenize_pieces(make_edge_case_df(spark), window=100), 100
    )
    sequences = {
        row.sequence_id: (row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in packing.assemble_sequences(packed_df, 100, pad_id=7).collect()
    }
    restored_ids = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][1][piece.offset :][
            : piece.length
        ]
    assert restored_ids == {
        doc_id: ids_of(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    for n_tokens, ids in sequences.values():
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
    assert (
        packing.pack_pieces(
            packing.tokenize_pieces(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_job_packs_each_token_exactly_once_with_little_padding(
    spark, small_dir, ids_of
):
    ids = {
        row.doc_id: ids_of(row.text)
        for row in queries.read_table(spark, small_dir).collect()
    }
    sequence_lengths = defaultdict(int)
    packed_positions = defaultdict(list)
    for piece in queries.packed_pieces(spark, small_dir).orderBy("offset").collect():
        piece_tokens = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(piece_tokens),
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
        packed_positions[piece.doc_id] += range(piece.start, piece.start + piece.length)
    assert all(
        sorted(packed_positions[doc_id]) == list(range(len(ids[doc_id])))
        for doc_id in ids
    )
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 + 2
    )


def test_cache_memory_scales_with_cached_words():
    def encode_as_bytes(words):
        return np.frombuffer(b"".join(words), np.uint8), np.fromiter(
            map(len, words), int
        )

    chunks = [Texts.of([make_text(seed, 5000)]) for seed in range(8)]
    cache = WordCache(np.uint32)
    tracemalloc.start()
    try:
        for texts in chunks:
            word_bytes, _ = cache.get(texts, texts.words(), encode_as_bytes)
            assert np.array_equal(word_bytes, texts.data[texts.data != ord(" ")])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 24 * 2**20
