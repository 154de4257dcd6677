"""Remove exact and near-duplicate lines with an edit-distance similarity join (Li et al., 2011).

If a line is split into `max_edits + 1` segments, at least one is unchanged by `max_edits` edits.
Each line is therefore indexed by its segments, and probes the indexes for its own and slightly
shorter lengths with the few substrings that could match a segment. Key counts identify the lines
that share a key with a different line; only those are shuffled and verified by edit distance.

Lines under a hot key, such as templated lines, are not compared pairwise. Their common parts are
stripped, and the same join is applied recursively to the remainders.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.arrays import ColumnArrays
from odograph.llm.corpus import Shard, ShardedCorpus, normalize_docs, deduplicate_by_id
from odograph.llm.edit_distance import bounded_levenshtein, common_prefix
from odograph.llm.linking import map_groups
from odograph.llm.tasks import clean_text, map_batches
from odograph.llm.texts import Texts
from odograph.operators.joins import SkewAwareLookup
from odograph.runtime import materialize, materialize_with_metrics

HOT_KEY_THRESHOLD = 2000

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
# One row per line and join key. `core` is the segmented text, if that is not the full line.
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "line_no": "int64",
        "digest": "binary",
        "key": "int64",
        "is_probe": "bool",
        "line": "string",
        "core": "string",
        "cut_start": "int64",
        "cut_end": "int64",
    }
)
_ENTRY_SCHEMA = (
    "doc_id long, line_no long, digest binary, key long, is_probe boolean, line string,"
    " core string, cut_start long, cut_end long"
)
_COMPARISON_BATCH_SIZE = 512


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 24,
    crowded_key: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Drop each line that is within `max_edits` code point edits of an earlier line.

    Lines are split on line feeds and ordered by document id, then line number. Lines shorter than
    `min_chars` must match exactly, and blank lines are always kept. Returns one row per document
    with `doc_id`, the remaining `text`, `n_lines`, the zero-based `removed_lines`, and `n_near`,
    the number of removed lines that had no earlier exact duplicate.

    `crowded_key` is the maximum number of lines compared under one key and does not affect the
    result. Null text is treated as empty, i.e. one blank line. Rows with a null id are dropped,
    duplicate ids keep their greatest text, and other columns are ignored. Empty input gives
    empty output.
    """
    duplicates = _find_duplicate_lines(
        docs, SegmentJoin(max_edits, min_chars), crowded_key
    )
    return _remove_lines(normalize_docs(docs), duplicates)


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24
) -> DataFrame:
    """Deduplicate lines as in `remove_repeated_lines`, preserving all input columns.

    A document with removed lines gets an updated `text` and, if present, `n_chars`; it is dropped
    if only whitespace remains. All other documents are unchanged, even those with null text.
    """
    duplicates = _find_duplicate_lines(
        docs, SegmentJoin(max_edits, min_chars), HOT_KEY_THRESHOLD
    )
    unique_docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        clean_text().alias("text"),
        F.struct("*").alias("row"),
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    output_row = F.when(F.size("removed_lines") == 0, F.array("row"))
    output_row = output_row.when(F.col("text").rlike(r"(?U)\S"), F.array(updated_row))
    return _remove_lines(unique_docs, duplicates).select(F.inline(output_row))


@dataclass(frozen=True)
class SegmentJoin:
    """Executor-side steps of the segment-based similarity join."""

    max_edits: int
    min_chars: int

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and below min_chars")

    def cuts(self) -> np.ndarray:
        """Return the substrings to select, as rows of (length difference, segment index, shift).

        The length difference is how much shorter the indexed line is. At least one unchanged
        segment has no more edits than segments on either side of it, which bounds the shifts.
        Rows with zero difference and zero shift are the line's own segments.
        """
        edits = self.max_edits
        return np.array(
            [
                (length_diff, segment, shift)
                for length_diff in range(edits + 1)
                for segment in range(edits + 1)
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= edits - segment
            ]
        )

    def segments(
        self, lines: Texts, min_length: np.ndarray, max_length: np.ndarray
    ) -> ColumnArrays:
        """Return each line's join keys for indexed lengths from `min_length` to `max_length`."""
        char_offsets = np.append(
            np.flatnonzero(lines.data & 0xC0 != 0x80), len(lines.data)
        )
        line_starts = np.searchsorted(char_offsets, lines.offsets)
        length_diff, segment, shift = self.cuts().T
        lengths = np.diff(line_starts)[:, None] - length_diff
        line_idx, cut_idx = np.nonzero(
            (lengths >= min_length[:, None]) & (lengths <= max_length[:, None])
        )
        length, segment, n_segments = (
            lengths[line_idx, cut_idx],
            segment[cut_idx],
            self.max_edits + 1,
        )
        start, end = (
            shift[cut_idx] + i * length // n_segments for i in (segment, segment + 1)
        )
        bounds = (char_offsets[line_starts[line_idx] + pos] for pos in (start, end))
        return {
            "line": line_idx,
            "key": arrays.span_hashes(lines.data, *bounds)
            + arrays.mix64(length * n_segments + segment),
            "is_probe": (length_diff[cut_idx] != 0) | (shift[cut_idx] != 0),
            "cut_start": start,
            "cut_end": end,
        }

    def keys(self, texts: Texts) -> ColumnArrays:
        """Return the segment keys and the full-line key of every non-blank line."""
        split = pc.split_pattern(texts.array, "\n")
        line_counts = split.value_lengths().to_numpy()
        lines = Texts(split.flatten())
        is_blank = pc.utf8_is_space(lines.array).to_numpy(zero_copy_only=False)
        sizes = np.diff(lines.offsets) * ~is_blank
        columns = self.segments(lines, np.full(len(lines), self.min_chars), sizes)
        non_blank = np.flatnonzero(sizes)
        hashes = arrays.span_hashes(
            lines.data, lines.offsets[non_blank], lines.offsets[non_blank + 1]
        )
        line_keys = {"line": non_blank, "key": hashes}
        defaults = np.zeros(len(non_blank), bool)
        columns = {
            name: np.append(columns[name], line_keys.get(name, defaults))
            for name in columns
        }
        line_idx = columns.pop("line")
        return columns | {
            "row": arrays.group_indices(line_counts)[line_idx],
            "line_no": arrays.concat_ranges(0, line_counts)[line_idx],
        }

    def entries(self, shard: Shard, repeated: ColumnArrays) -> pa.Table:
        """Return digests of exact duplicates and join entries for near-duplicate candidates."""
        split = pc.split_pattern(shard.texts.array, "\n")
        lines = split.flatten()
        line_idx = split.offsets.to_numpy()[repeated["row"]]
        line_idx = line_idx + repeated["line_no"]
        is_full_line = repeated["cut_end"] == 0
        duplicates = lines.take(line_idx[is_full_line]).cast(pa.binary()).to_pylist()
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in duplicates], pa.binary()
        )

        # A key that occurs no more often than its line is shared only by exact duplicates.
        occurrences = np.ones(len(lines), int)
        is_first = np.ones(len(lines), bool)
        occurrences[line_idx[is_full_line]] = repeated["total"][is_full_line]
        is_first[line_idx[is_full_line]] = ~arrays.is_duplicate_or_null(digests)
        is_candidate = (repeated["total"] > occurrences[line_idx]) & (
            repeated["least_is_probe"] == 0
        )
        is_candidate &= is_first[line_idx]

        columns = repeated | {"doc_id": shard.doc_ids[repeated["row"]]}
        exact = {name: columns[name][is_full_line] for name in _LINE_KEY_COLUMNS} | {
            "digest": digests
        }
        candidates = {name: values[is_candidate] for name, values in columns.items()}
        return pa.concat_tables(
            [
                _to_entry_table(exact),
                _to_entry_table(
                    candidates | {"line": lines.take(line_idx[is_candidate])}
                ),
            ]
        )

    def split_again(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each hot-key entry with entries for the segments of its `core`."""
        for batch in batches:
            indexed_length = batch["core_length"].to_numpy()
            columns = self.segments(
                Texts(batch["core"]), indexed_length, indexed_length
            )
            parents = batch.take(columns.pop("line"))
            columns["key"] += arrays.mix64(parents["key"].to_numpy())
            columns["is_probe"] |= parents["is_probe"].to_numpy(zero_copy_only=False)
            columns |= {
                name: parents[name] for name in (*_LINE_KEY_COLUMNS, "line", "core")
            }
            yield from _to_entry_table(columns).to_batches()

    def verify(self, group: pa.RecordBatch) -> list[np.ndarray]:
        """Return the `doc_id` and `line_no` of lines within `max_edits` of an earlier line.

        `group` holds the lines for one join key, in corpus order.
        """
        key_columns = [group[name].to_numpy() for name in _LINE_KEY_COLUMNS]
        run_starts, _ = arrays.find_runs(*key_columns)
        lines = group["line"].take(run_starts).to_pylist()
        # Prefilter by character histogram: an edit changes at most two counts, each by one.
        char_bins = [
            np.frombuffer(line.encode("utf-32-le"), np.int32) % 64 for line in lines
        ]
        counts = np.array(
            [np.bincount(bins, minlength=64) for bins in char_bins], np.int32
        )

        def has_earlier_match(index: int) -> bool:
            for start in range(0, index, _COMPARISON_BATCH_SIZE):
                batch_counts = counts[
                    start : min(start + _COMPARISON_BATCH_SIZE, index)
                ]
                is_candidate = (
                    np.abs(batch_counts - counts[index]).sum(axis=1)
                    <= 2 * self.max_edits
                )
                for other in start + np.flatnonzero(is_candidate):
                    distance = bounded_levenshtein(
                        lines[other], lines[index], self.max_edits
                    )
                    if distance <= self.max_edits:
                        return True
            return False

        duplicate_idx = run_starts[
            [has_earlier_match(index) for index in range(len(lines))]
        ]
        return [values[duplicate_idx] for values in key_columns]


def _to_entry_table(columns: dict) -> pa.Table:
    n_rows = len(columns["doc_id"])
    if "key" in columns:
        columns = columns | {"key": columns["key"].view(np.int64)}
    values = [
        columns.get(field.name, pa.nulls(n_rows, field.type))
        for field in _ENTRY_ARROW_SCHEMA
    ]
    return pa.table(values, schema=_ENTRY_ARROW_SCHEMA)


def _find_duplicate_lines(
    docs: DataFrame, segment_join: SegmentJoin, crowded_key: int
) -> DataFrame:
    """Return `removed_lines` and `n_near` for each `doc_id` that has lines to remove."""
    entries = materialize(
        ShardedCorpus(docs).map_repeated(
            lambda shard: shard.gather(segment_join.keys),
            segment_join.entries,
            _ENTRY_SCHEMA,
            least={"is_probe": np.int8},
        )
    )
    digests = entries.where("digest IS NOT NULL")
    first_seen = (
        digests.groupBy("digest")
        .agg(F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("at"))
        .select("at.*")
    )
    exact = materialize(
        digests.select(_LINE_KEY_COLUMNS).join(
            first_seen, _LINE_KEY_COLUMNS, "left_anti"
        )
    )
    candidates = entries.where("digest IS NULL").join(
        exact, _LINE_KEY_COLUMNS, "left_anti"
    )
    near = _find_near_duplicate_lines(candidates, segment_join, crowded_key)

    removed = exact.withColumn("near", F.lit(False)).union(
        near.withColumn("near", F.lit(True))
    )
    return removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed_lines"),
        F.size(F.collect_set(F.when(F.col("near"), F.col("line_no")))).alias("n_near"),
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines`, `removed_lines` and `n_near`."""
    joined = SkewAwareLookup(docs, duplicates, ["doc_id"]).join("left")
    joined = joined.withColumns(
        {
            "lines": F.split("text", "\n"),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return joined.withColumn("text", text).select(
        *docs.columns,
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
        F.zeroifnull("n_near").cast("long").alias("n_near"),
    )


def _find_near_duplicate_lines(
    entries: DataFrame, segment_join: SegmentJoin, crowded_key: int
) -> DataFrame:
    """Return lines that match an earlier line under any key. A line may appear more than once."""

    def verify_candidates(df: DataFrame) -> DataFrame:
        return map_groups(
            df.select("key", *_LINE_KEY_COLUMNS, "line"),
            ["key"],
            _LINE_KEY_COLUMNS,
            segment_join.verify,
            _LINE_KEY_COLUMNS,
        )

    text = F.coalesce("core", "line")
    remainder = F.concat(
        F.left(text, F.col("cut_start")), F.substr(text, F.col("cut_end") + 1)
    )
    matches = []
    while True:
        hot_key_counts = (
            entries.groupBy("key").count().where(F.col("count") > crowded_key)
        )
        hot_keys, metrics = materialize_with_metrics(hot_key_counts.select("key"))
        if not metrics["rows"]:
            return reduce(DataFrame.union, matches, verify_candidates(entries))
        hot_key_lookup = SkewAwareLookup(
            entries.withColumn("rest", remainder), hot_keys, ["key"], is_stored=True
        )
        hot_entries = hot_key_lookup.join("left_semi")
        hot_entries = SkewAwareLookup(
            hot_entries, _compute_common_affixes(hot_entries), ["key"]
        ).join("inner")
        core = F.substr("rest", F.col("prefix") + 1, F.length("rest") - F.col("common"))
        hot_entries = hot_entries.withColumn("core", core).drop("rest")
        # Lines with a core of at most `max_edits` nearly all match on the first comparison.
        can_split = F.col("core_length") > segment_join.max_edits
        matches += [
            verify_candidates(hot_key_lookup.join("left_anti")),
            verify_candidates(hot_entries.where(~can_split)),
        ]
        entries = materialize(
            map_batches(
                hot_entries.where(can_split), segment_join.split_again, _ENTRY_SCHEMA
            )
        )


def _compute_common_affixes(hot_entries: DataFrame) -> DataFrame:
    """For each key with an indexed line, return the length of the remainders' common `prefix`,
    their combined prefix and suffix length (`common`), and the indexed lines' `core_length`.
    """

    @F.arrow_udf("long")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, min_values.to_pylist(), max_values.to_pylist()),
            pa.int64(),
        )

    remainder = F.col("rest")
    reversed_remainder = F.reverse("rest")
    affixes = hot_entries.groupBy("key").agg(
        F.min(F.when(~F.col("is_probe"), F.length("rest"))).alias("length"),
        common_prefix_length(F.min(remainder), F.max(remainder)).alias("prefix"),
        common_prefix_length(
            F.min(reversed_remainder), F.max(reversed_remainder)
        ).alias("suffix"),
    )
    affix_length = F.least(F.col("prefix") + F.col("suffix"), "length")
    return affixes.where("length IS NOT NULL").select(
        "key",
        "prefix",
        affix_length.alias("common"),
        (F.col("length") - affix_length).alias("core_length"),
    )
