"""Incrementally scan all file versions for credentials, processing each distinct blob only once.

A ledger keyed by the SHA-256 of the content records which rule versions have scanned each blob and
what they matched. Later scans apply all rules to new blobs, and only changed rules to known blobs.
The ledger stores hashes and offsets, never the secrets themselves.
"""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm.tasks import clean_text, map_batches, iter_text_chunks
from odograph.operators.joins import SkewAwareLookup, prefilter_by_keys
from odograph.runtime import materialize_with_metrics, create_empty_df, scratch_scope
from odograph.sources.files import Folder

_LEDGER_TYPES = {
    "blob": "string",
    "rule_versions": "array<string>",
    "matches": "array<struct<rule_version: string, start: long, end: long>>",
}
_LEDGER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _LEDGER_TYPES.items())
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"rule_version": "string", "start": "int64", "end": "int64"})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets.

    Finds leftmost, non-overlapping matches of `pattern` and discards those whose capture `group`
    is shorter than `min_length`.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that any change triggers a rescan."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the span of each full match as code point offsets, with an exclusive end."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Generic patterns: assignments to credential-like names, access key IDs and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials in well-known public formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    # Match and then discard a header with no payload and signature, to avoid rescanning it.
    SecretRule("jwt", r"eyJ[\w-]{8,}+(\.eyJ[\w-]{8,}+\.[\w-]{8,}+|)", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/:@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


class ScanLedger:
    """An append-only log of scan results, stored as Parquet files at `location`.

    Each row is self-contained, so interrupted or repeated scans are safe.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location

    def entries(self) -> DataFrame:
        """Return one row per `blob` and scan, with the `rule_versions` applied and `matches`."""
        if not self._exists():
            return create_empty_df(self._spark, _LEDGER_TYPES)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._location)

    def scan(self, df: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Update the ledger and return `df` with `blob` and `findings` added or replaced.

        `df` has a `text` column and any identifying columns, such as path and revision, which may
        contain nulls or duplicates. Findings have a `kind`, `start` and `end`, and are sorted by
        start, then by position in `rules`. Null text is treated as empty, and empty input produces
        empty output.
        """
        self.update(df, rules)
        hashed_df = df.drop("findings").withColumn("blob", _content_hash())
        joined_df = SkewAwareLookup(hashed_df, self._findings(rules), ["blob"]).join(
            "left"
        )
        return joined_df.withColumn("findings", F.coalesce("findings", F.array()))

    def update(self, df: DataFrame, rules: Sequence[SecretRule] = RULES) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        by_version = {rule.version: rule for rule in rules}
        blobs_df = df.select(_content_hash().alias("blob"), clean_text().alias("text"))
        seen_versions = F.flatten(F.collect_list("rule_versions")).alias("seen")
        missing_versions = F.array_except(
            F.lit(list(by_version)), F.coalesce("seen", F.array())
        )
        pending_df = (
            blobs_df.select("blob")
            .distinct()
            .join(self.entries().groupBy("blob").agg(seen_versions), "blob", "left")
            .select("blob", missing_versions.alias("rule_versions"))
            .where(F.size("rule_versions") > 0)
        )
        with scratch_scope(self._spark):
            pending_df, metrics = materialize_with_metrics(
                pending_df, pairs=F.sum(F.size("rule_versions"))
            )
            if metrics["rows"]:
                if self._exists():
                    blobs_df = prefilter_by_keys(
                        blobs_df, pending_df, "blob", metrics["rows"]
                    )
                deduped_df = blobs_df.dropDuplicates(["blob"])
                scan = partial(_apply_rules, by_version=by_version)
                scanned_df = map_batches(
                    deduped_df.join(pending_df, "blob"), scan, _LEDGER_SCHEMA
                )
                scanned_df.write.mode("append").parquet(self._location)
        return metrics["pairs"] or 0

    def _exists(self) -> bool:
        return Folder(self._spark, self._location).exists()

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        rule_pos = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        )
        matches = (
            self.entries()
            .select("blob", F.inline("matches"))
            .withColumn("place", rule_pos)
        )
        kind = F.lit([rule.kind for rule in rules])[F.col("place") - 1]
        finding = F.struct(kind.cast("string").alias("kind"), "start", "end").alias(
            "finding"
        )
        ordered = F.array_sort(F.collect_set(F.struct("start", "place", finding)))
        return (
            matches.where("place > 0")
            .groupBy("blob")
            .agg(ordered["finding"].alias("findings"))
        )


def _content_hash() -> Column:
    return F.sha2(clean_text(), 256)


def _apply_rules(
    batches: Iterator[pa.RecordBatch], by_version: dict[str, SecretRule]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_chunks(batches):
        matches = [
            [
                (version, *span)
                for version in versions
                for span in by_version[version].spans(text)
            ]
            for text, versions in zip(
                texts.array.to_pylist(), batch["rule_versions"].to_pylist()
            )
        ]
        yield batch.drop_columns("text").append_column(
            "matches", pa.array(matches, _MATCHES_ARROW_TYPE)
        )
