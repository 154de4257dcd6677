"""Exact substring deduplication using a distributed suffix array.

1. Assign each suffix an anchor (minimizer): the smallest hash among the short substrings of its
   first `min_bytes`. Suffixes with the same prefix share an anchor, as do runs of adjacent ones.
2. Count the anchors and drop runs whose anchor is unique, since they cannot contain a duplicate.
3. Shuffle the remaining runs by anchor, each with the text snippet that its suffixes start with.
4. Build each partition of the suffix array one bucket at a time. Adjacent entries whose first
   `min_bytes` match are occurrences of the same substring, and all but the earliest are removed.

Hashes are used only for partitioning; every removal is verified by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from odograph.llm import arrays
from odograph.llm.arrays import ColumnArrays
from odograph.llm.corpus import Shard, ShardedCorpus
from odograph.llm.suffix_sort import iter_sorted_buckets
from odograph.llm.texts import Texts, to_list_array

HOT_ANCHOR_THRESHOLD = 50_000

_SUFFIX_RUN_SCHEMA = (
    "part long, shard long, doc_id long, start int, suffixes int, snippet binary"
)
_DUPLICATE_SCHEMA = "shard long, doc_id long, start int, suffixes int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_MAX_RUN_LENGTH = 4096
_SINGLE_SUFFIX_BATCH_SIZE = 2**17


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, crowded_anchor: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier.

    Occurrences are ordered by document ID, then by offset. Substrings are matched against the
    original input, may overlap, and never cross document boundaries. Returns one row per document
    with `doc_id`, `n_bytes`, the maximal removed `spans` as UTF-8 byte offsets, and the `kept`
    bytes, which may start or end in the middle of a character.

    To mitigate skew, the suffixes of an anchor with more than `crowded_anchor` occurrences are
    distributed individually across all tasks. This does not affect the result.

    Null and empty texts yield no kept bytes and no spans. Rows with a null ID are dropped, rows
    with the same ID are deduplicated by keeping the maximum text, and other columns are ignored.
    Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    corpus = ShardedCorpus(docs)
    runs_df = corpus.map_repeated(
        lambda shard: shard.gather(partial(_find_anchored_runs, min_bytes=min_bytes)),
        partial(
            _partition_runs,
            parts=corpus.count,
            min_bytes=min_bytes,
            crowded_anchor=crowded_anchor,
        ),
        _SUFFIX_RUN_SCHEMA,
    )
    repeats_df = runs_df.groupBy("part").applyInArrow(
        lambda partition: _find_duplicate_suffixes(partition, min_bytes),
        _DUPLICATE_SCHEMA,
    )
    return corpus.map_with(
        repeats_df, partial(_remove_spans, min_bytes=min_bytes), _RESULT_SCHEMA
    )


def _find_anchored_runs(texts: Texts, min_bytes: int) -> ColumnArrays:
    """Group suffixes of at least `min_bytes` into runs that share an anchor position."""
    anchor_bytes = max(min_bytes // 24 * 8, 4)
    hashes = arrays.rolling_hashes(texts.data, anchor_bytes)
    anchors = arrays.minimizers(hashes, min_bytes - anchor_bytes + 1)
    limits = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    boundaries = np.sort(
        np.concatenate([arrays.find_runs(anchors)[0], texts.offsets, limits])
    )
    boundaries = boundaries[arrays.find_runs(boundaries)[0]]
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[rows]
    starts = boundaries[:-1][in_bounds]
    rows = rows[in_bounds]
    return {
        "key": arrays.mix64(hashes[anchors[starts]]),
        "row": rows,
        "start": starts - texts.offsets[rows],
        "suffixes": np.diff(boundaries)[in_bounds],
    }


def _partition_runs(
    shard: Shard, found: ColumnArrays, parts: int, min_bytes: int, crowded_anchor: int
) -> pa.Table:
    """Assign each run to a suffix array partition based on its anchor."""
    positions = shard.texts.offsets[found["row"]] + found["start"]
    # Periodic text repeats the same anchor, so merge such adjacent runs before the shuffle.
    skipped_bytes = positions - arrays.counts_to_offsets(found["suffixes"])[:-1]
    run_starts, _ = arrays.find_runs(
        found["key"], skipped_bytes, found["start"] // _MAX_RUN_LENGTH
    )
    positions = positions[run_starts]
    counts = np.add.reduceat(found["suffixes"], run_starts)
    runs = _attach_snippets(
        shard, found["key"][run_starts] % parts, positions, counts, min_bytes
    )

    is_hot = (found["total"][run_starts] > crowded_anchor) & _is_unresolved(runs)
    partitioned = [runs.filter(~is_hot)]
    positions = positions[is_hot]
    counts = counts[is_hot]
    for batch in arrays.bounded_slices(counts, _SINGLE_SUFFIX_BATCH_SIZE):
        suffixes = arrays.concat_ranges(positions[batch], counts[batch])
        keys = arrays.span_hashes(shard.texts.data, suffixes, suffixes + min_bytes)
        partitioned.append(
            _attach_snippets(
                shard, keys % parts, suffixes, np.ones_like(suffixes), min_bytes
            )
        )
    partitioned = pa.concat_tables(partitioned)
    is_unresolved = _is_unresolved(partitioned)
    resolved = _merge_duplicate_runs(partitioned.filter(~is_unresolved), min_bytes)
    resolved = resolved.append_column("part", resolved["shard"])
    return pa.concat_tables(
        [partitioned.filter(is_unresolved), resolved], promote_options="default"
    )


def _attach_snippets(
    shard: Shard,
    parts: np.ndarray,
    positions: np.ndarray,
    counts: np.ndarray,
    min_bytes: int,
) -> pa.Table:
    """Build a table of runs with their text snippets.

    A duplicate of an earlier run is already resolved, so it is shuffled with a null snippet.
    """
    snippets = pa.array(
        shard.texts.slices(positions, positions + counts + min_bytes - 1), pa.binary()
    )
    is_duplicate = arrays.is_duplicate_or_null(snippets)
    rows = np.searchsorted(shard.texts.offsets, positions, "right") - 1
    return pa.table(
        {
            "part": parts.astype(int),
            "shard": np.full(len(rows), shard.number),
            "doc_id": shard.doc_ids[rows],
            "start": (positions - shard.texts.offsets[rows]).astype(np.int32),
            "suffixes": counts.astype(np.int32),
            "snippet": snippets.take(pa.array(np.arange(len(rows)), mask=is_duplicate)),
        }
    )


def _is_unresolved(runs: pa.Table) -> np.ndarray:
    return pc.is_valid(runs["snippet"]).to_numpy()


def _merge_duplicate_runs(repeats: pa.Table, min_bytes: int) -> pa.Table:
    """Merge runs into the fewest that cover the same bytes, so a duplicated text is one row."""
    doc_ids, first_rows, doc_indices = np.unique(
        repeats["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    doc_indices, starts, ends = _compute_removed_spans(doc_indices, repeats, min_bytes)
    return pa.table(
        {
            "shard": repeats["shard"].take(first_rows[doc_indices]),
            "doc_id": doc_ids[doc_indices],
            "start": starts.astype(np.int32),
            "suffixes": (ends - starts - min_bytes + 1).astype(np.int32),
        }
    )


def _compute_removed_spans(
    doc_indices: np.ndarray, repeats: pa.Table, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = repeats["start"].to_numpy().astype(int)
    ends = starts + repeats["suffixes"].to_numpy() + min_bytes - 1
    return arrays.merge_spans(doc_indices, starts, ends)


def _find_duplicate_suffixes(partition: pa.Table, min_bytes: int) -> pa.Table:
    """Find the runs of suffixes in a partition whose first `min_bytes` match an earlier suffix."""
    partition = partition.drop_columns("part").sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    is_duplicate = arrays.is_duplicate_or_null(partition["snippet"].combine_chunks())
    distinct = partition.filter(~is_duplicate)
    counts = distinct["suffixes"].to_numpy()
    offsets = arrays.counts_to_offsets(counts + min_bytes - 1)
    data = np.frombuffer(b"".join(distinct["snippet"].to_pylist()), np.uint8)

    blocks = arrays.sliding_windows(data, "<u8")
    is_repeat = np.zeros(len(data), bool)
    for bucket in iter_sorted_buckets(data, arrays.concat_ranges(offsets[:-1], counts)):
        matches = np.arange(1, len(bucket))
        for shift in (min_bytes - 8, *range(0, min_bytes - 8, 8)):
            matches = matches[
                blocks[bucket[matches] + shift] == blocks[bucket[matches - 1] + shift]
            ]
        is_repeat[bucket] = True
        is_repeat[
            np.minimum.reduceat(bucket, np.delete(np.arange(len(bucket)), matches))
        ] = False

    starts, ends = np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(offsets, starts, "right") - 1
    repeats = {
        "shard": distinct["shard"].take(rows),
        "doc_id": distinct["doc_id"].take(rows),
        "start": (distinct["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
            np.int32
        ),
        "suffixes": (ends - starts).astype(np.int32),
    }
    duplicate_runs = {name: partition[name].filter(is_duplicate) for name in repeats}
    return _merge_duplicate_runs(
        pa.concat_tables([pa.table(repeats), pa.table(duplicate_runs)]), min_bytes
    )


def _remove_spans(shard: Shard, repeats: pa.Table, min_bytes: int) -> pa.Table:
    rows, starts, ends = _compute_removed_spans(
        shard.rows_of(repeats), repeats, min_bytes
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = shard.texts.offsets
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(
                spans, np.bincount(rows, minlength=len(shard.doc_ids))
            ),
            "kept": shard.texts.without(offsets[rows] + starts, offsets[rows] + ends),
        }
    )
