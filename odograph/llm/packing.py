"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the context window. Spark builds a histogram of piece
lengths, a packing plan is solved on that histogram, and each piece is assigned to a sequence by its
rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.corpus import normalize_docs
from odograph.llm.packing_plan import PACKING_DEPTH, build_packing_plan
from odograph.llm.tasks import (
    map_batches,
    release_memory,
    broadcast_value,
    iter_text_chunks,
)
from odograph.llm.texts import to_binary_array
from odograph.llm.tokens import Encoder, get_tokenizer_path
from odograph.runtime import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2

_PIECE_KEY_COLUMNS = ("doc_id", "start")
# Frequent lengths are salted for ranking. These bound the number of groups beyond one per length.
_MIN_GROUP_SIZE = 500
_MAX_GROUPS = 100_000


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into full windows and a remainder.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens`, and `ids` as
    little-endian 32-bit integers. A null or empty text yields one piece containing only `eos_id`.
    Rows with a null id are dropped, duplicate ids keep their greatest text, and other columns are
    ignored.
    """
    encoder_broadcast = broadcast_value(
        docs.sparkSession, Encoder(tokenizer_path or get_tokenizer_path(TOKENIZER_FILE))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Free memory held from earlier stages so the tokenizer and its cache do not add to it.
        release_memory()
        for batch, texts in iter_text_chunks(batches):
            ids, token_counts = encoder_broadcast.value.encode(texts)
            ids = np.insert(ids, np.cumsum(token_counts), eos_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // window)
            row_idx = arrays.group_indices(piece_counts)
            starts = window * arrays.concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[row_idx] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_idx],
                    "ids": to_binary_array(ids.astype("<u4"), lengths),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(normalize_docs(docs), tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, depth: int = PACKING_DEPTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_pieces`, preserving its columns.

    Sequences are numbered from 0, hold at most `window` tokens, and are filled contiguously from
    offset 0. The least-squares fit combines up to `depth` pieces per sequence; the greedy fallback
    has no such limit. Ties in length are broken by `doc_id` and `start`, so the result does not
    depend on partitioning. Empty input gives empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().limit(window + 1).collect():
        if not length or not 0 < length <= window:
            raise ValueError(
                f"A piece of length {length} does not fit a window of {window}"
            )
        histogram[length] = count
    plan = build_packing_plan(histogram, depth)

    @F.arrow_udf("long")
    def get_sequence_id(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.array(plan.sequence_ids(lengths.to_numpy(), ranks.to_numpy()))

    # Keep the token ids out of the window functions, and join them to the assignments afterwards.
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), *_PIECE_KEY_COLUMNS
    )
    offset = (F.sum("length").over(sequence_window) - F.col("length")).alias("offset")
    assignments = _rank_within_length(pieces, histogram).withColumn(
        "sequence_id", get_sequence_id("length", "rank")
    )
    return pieces.join(
        assignments.select(*_PIECE_KEY_COLUMNS, "sequence_id", offset),
        list(_PIECE_KEY_COLUMNS),
    )


def assemble_sequences(
    packed_pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, piece `lengths`, and concatenated `ids`.

    The ids are padded to `window` unless the token count is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padded_ids = F.rpad(
        ids, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        padded_ids.alias("ids"),
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return each piece's `length` and its zero-based `rank` among pieces of that length."""
    salt_counts = histogram // max(_MIN_GROUP_SIZE, histogram.sum() // _MAX_GROUPS) + 1
    salts_by_length = F.from_json(F.lit(str(salt_counts.tolist())), "array<long>")
    salt = F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS), salts_by_length[F.col("length")])
    salted = pieces.select(*_PIECE_KEY_COLUMNS, "length", salt.alias("salt"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    group_window = Window.partitionBy("length", "salt").orderBy(*_PIECE_KEY_COLUMNS)
    return salted.join(F.broadcast(group_offsets), ["length", "salt"]).select(
        *_PIECE_KEY_COLUMNS,
        "length",
        (F.col("before") + F.row_number().over(group_window) - 1).alias("rank"),
    )
