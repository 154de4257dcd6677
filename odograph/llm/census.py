"""Count keys across shards and report back to each shard which of its keys are duplicated.

Records are shuffled in batches, one row per sender and receiver, and every task pre-aggregates by
key before sending. No task receives from more than `fan_in` others. With more shards than that,
counting runs as a multi-level tree aggregation: each level narrows a task's key range and widens
the set of shards it covers. This avoids tiny batches and bounds skew, since a key present in every
shard sends at most `fan_in` records to any one task. Results are routed back along the same path.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from odograph.llm import arrays
from odograph.llm.arrays import ColumnArrays


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group by `shard`, re-aliasing columns to avoid ambiguity when `df` is reused in a plan."""
    return df.select(*(F.col(name).alias(name) for name in df.columns)).groupBy("shard")


@dataclass(frozen=True)
class DistributedKeyCounter:
    """Count keys across shards using tree aggregation.

    Task IDs have `levels` digits in base `width`, and each level routes on one digit.

    A key's aggregate holds its `total` count and the lexicographic minimum over the columns in
    `least`, which maps column names to dtypes. If the `flags` bitmask is nonzero, records also
    carry a `flags` column, and a key is returned only if each bit of the mask is set in at least
    one of its occurrences.
    """

    width: int
    levels: int
    least: dict[str, type]
    key_bits: int = 64
    flags: int = 0

    @classmethod
    def of(cls, num_shards: int, fan_in: int, least: Mapping[str, type]) -> Self:
        """Create a counter with the fewest levels needed for `num_shards`."""
        if fan_in < 2:
            raise ValueError("The fan-in of a census must be at least 2")
        levels = next(depth for depth in count(1) if fan_in**depth >= num_shards)
        widths = count(math.floor(num_shards ** (1 / levels)))
        return cls(
            next(width for width in widths if width**levels >= num_shards),
            levels,
            dict(least),
        )

    @property
    def types(self) -> dict[str, type]:
        """The dtype of each record field, by name."""
        flags_field = {"flags": np.uint8} if self.flags else {}
        return {"key": np.uint64, "total": np.int64, **self.least, **flags_field}

    @property
    def schema(self) -> str:
        """The DDL schema of a batch row; `shard` identifies the receiving task."""
        fields = ", ".join(f"{name} binary" for name in self.types)
        return f"shard long, sender long, size long, {fields}"

    def report(self, shard_id: int, occurrences: ColumnArrays) -> pa.Table:
        """Pre-aggregate a shard's keys and route them to the tasks that own their key ranges."""
        return self._send(
            0, shard_id, occurrences | {"total": np.ones(len(occurrences["key"]), int)}
        )

    def answers(self, partial_counts: DataFrame, level: int = 1) -> DataFrame:
        """Return each duplicate key's aggregate, routed to every sender that reported the key."""
        if level == self.levels:
            return group_by_shard(partial_counts).applyInArrow(
                lambda batches: self._answer(batches), self.schema
            )
        final_counts = self.answers(self.relayed(partial_counts, level), level + 1)
        cogrouped = group_by_shard(partial_counts).cogroup(group_by_shard(final_counts))
        return cogrouped.applyInArrow(
            lambda batches, results: self._pass_back(batches, results), self.schema
        )

    def relayed(self, partial_counts: DataFrame, level: int) -> DataFrame:
        """Merge each task's partial counts and route them to the tasks at `level`."""

        def merge_and_forward(batches: pa.Table) -> pa.Table:
            return self._send(
                level, _get_target_shard(batches), self._unpack(batches)[1]
            )

        return group_by_shard(partial_counts).applyInArrow(
            merge_and_forward, self.schema
        )

    def keep_repeated(
        self, occurrences: ColumnArrays, result_batches: pa.Table
    ) -> ColumnArrays:
        """Filter occurrences to the keys in `result_batches` and attach each key's aggregates."""
        hits, aggregates = self._look_up(occurrences["key"], result_batches)
        min_columns = {f"least_{name}": aggregates[name] for name in self.least}
        return (
            arrays.select(occurrences, hits)
            | min_columns
            | {"total": aggregates["total"]}
        )

    def repeated(self, keys: np.ndarray, result_batches: pa.Table) -> np.ndarray:
        """Return the indices of the `keys` that appear in `result_batches`."""
        return self._look_up(keys, result_batches)[0]

    def _send(self, level: int, sender: int, records: ColumnArrays) -> pa.Table:
        _, _, aggregates = self._tally(records)
        key_prefixes = aggregates["key"] << (64 - self.key_bits) >> 32
        owner_tasks = ((key_prefixes * self.width**self.levels) >> 32).astype(int)
        stride = self.width ** (self.levels - 1 - level)
        digit_deltas = (
            owner_tasks // stride % self.width - sender // stride % self.width
        )
        return self._pack(sender + digit_deltas * stride, sender, aggregates)

    def _answer(self, batches: pa.Table) -> pa.Table:
        senders, records = self._unpack(batches)
        order, group_sizes, aggregates = self._tally(records)
        group_ids = np.empty_like(order)
        group_ids[order] = arrays.group_indices(group_sizes)
        is_match = aggregates["total"] > 1
        if self.flags:
            is_match &= aggregates["flags"] & self.flags == self.flags
        hits = np.flatnonzero(is_match[group_ids])
        return self._pack(
            senders[hits],
            _get_target_shard(batches),
            arrays.select(aggregates, group_ids[hits]),
        )

    def _pass_back(self, batches: pa.Table, result_batches: pa.Table) -> pa.Table:
        senders, records = self._unpack(batches)
        hits, aggregates = self._look_up(records["key"], result_batches)
        return self._pack(senders[hits], _get_target_shard(batches), aggregates)

    def _look_up(
        self, keys: np.ndarray, result_batches: pa.Table
    ) -> tuple[np.ndarray, ColumnArrays]:
        """Return the indices of the `keys` found in `result_batches`, and their aggregates."""
        _, aggregates = self._unpack(result_batches)
        order = arrays.argsort_hashes(aggregates["key"])
        hits, positions = arrays.lookup_hashes(aggregates["key"][order], keys)
        return hits, arrays.select(aggregates, order[positions])

    def _tally(
        self, records: ColumnArrays
    ) -> tuple[np.ndarray, np.ndarray, ColumnArrays]:
        """Aggregate by key, returning the sort order, group sizes and one record per key."""
        order = arrays.argsort_hashes(records["key"])
        sorted_keys = records["key"][order]
        starts, group_sizes = arrays.find_runs(sorted_keys)
        prefix_sums = arrays.counts_to_offsets(records["total"][order])
        aggregates = {
            "key": sorted_keys[starts],
            "total": np.diff(prefix_sums[starts], append=prefix_sums[-1]),
        }
        if self.flags:
            aggregates["flags"] = np.bitwise_or.reduceat(
                records["flags"][order], starts
            )
        is_tied = np.ones(len(sorted_keys), bool)
        for name, dtype in self.least.items():
            values = records[name][order].astype(dtype)
            aggregates[name] = np.minimum.reduceat(
                np.where(is_tied, values, np.iinfo(dtype).max), starts
            )
            is_tied &= values == np.repeat(aggregates[name], group_sizes)
        return order, group_sizes, aggregates

    def _pack(
        self, receivers: np.ndarray, sender: int, records: ColumnArrays
    ) -> pa.Table:
        starts, sizes = arrays.find_runs(receivers)
        batches = {
            "shard": receivers[starts].astype(int),
            "sender": np.full(len(starts), sender),
        }
        batches["size"] = sizes
        # Keys are sorted within a batch, so delta encoding makes them smaller.
        key_deltas = np.diff(records["key"], prepend=np.uint64(0))
        key_deltas[starts] = records["key"][starts]
        for name, dtype in self.types.items():
            values = key_deltas if name == "key" else records[name]
            batches[name] = _encode_byte_stream_split(
                np.ascontiguousarray(values, dtype), starts, sizes
            )
        return pa.table(batches)

    def _unpack(self, batches: pa.Table) -> tuple[np.ndarray, ColumnArrays]:
        sizes = batches["size"].to_numpy()
        records = {
            name: _decode_byte_stream_split(batches[name].to_pylist(), sizes, dtype)
            for name, dtype in self.types.items()
        }
        prefix_sums = np.cumsum(np.append(np.uint64(0), records["key"]))
        records["key"] = prefix_sums[1:] - np.repeat(
            prefix_sums[arrays.counts_to_offsets(sizes)[:-1]], sizes
        )
        return np.repeat(batches["sender"].to_numpy(), sizes), records


def _encode_byte_stream_split(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    """Encode each run of values as one stream per byte position, which compresses well.

    High-order bytes that are zero in every value are omitted.
    """
    byte_width = -(
        -int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length() // 8
    )
    streams = values.view(np.uint8).reshape(-1, values.itemsize).T[:byte_width].copy()
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array(
        [streams[:, start:end].copy().tobytes() for start, end in bounds], pa.binary()
    )


def _decode_byte_stream_split(
    payloads: list[bytes], sizes: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode the output of `_encode_byte_stream_split` into a flat array."""
    values = np.zeros(sizes.sum(), dtype)
    streams = np.zeros((values.itemsize, len(values)), np.uint8)
    byte_width = 0
    for payload, start, size in zip(
        payloads, arrays.counts_to_offsets(sizes).tolist(), sizes.tolist()
    ):
        block = np.frombuffer(payload, np.uint8).reshape(-1, size)
        streams[: len(block), start : start + size], byte_width = block, max(
            byte_width, len(block)
        )
    for byte_index in range(byte_width):
        values.view(np.uint8)[byte_index :: values.itemsize] = streams[byte_index]
    return values


def _get_target_shard(batches: pa.Table) -> int:
    return batches["shard"][0].as_py()
