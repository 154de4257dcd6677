"""Predefined corpus jobs. Each takes a session and a directory containing `documents.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm import (
    decontamination,
    fingerprints,
    language,
    line_dedup,
    minhash,
    packing,
    secret_scan,
    suffix_dedup,
    toxicity,
)
from odograph.runtime import temporary_location

TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents sharing 85% of their 3-word shingles, keeping the first of each cluster."""
    scheme = minhash.MinHashScheme(shingle_words=3, min_percent=85)
    return minhash.group_near_duplicates(read_table(spark, data_dir), scheme)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings; return per-document counts and a hash of the rest."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir), min_bytes=100
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count and list the credentials in each document, storing the scan ledger at `location`."""
    ledger = secret_scan.ScanLedger(spark, location or temporary_location(spark))
    scanned_df = ledger.scan(read_table(spark, data_dir).select("doc_id", "text"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(formatted, ",")

    return scanned_df.select(
        "doc_id",
        *(_array_size(filter_findings(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's lines within edit distance 2 of an earlier line, and hash the rest."""
    deduped_df = line_dedup.remove_repeated_lines(read_table(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines").alias("n_removed"),
        "n_near",
        "removed_lines",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain most of an item from `benchmark.parquet`, in any order."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_table(spark, data_dir), benchmark_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of `labels.parquet` and score every document."""
    docs = read_table(spark, data_dir)
    is_held_out = _fold_id(4) == 2
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise similarity."""
    docs = fingerprints.Fingerprinter().with_fingerprint(read_table(spark, data_dir))
    return docs.select("doc_id", "fingerprint")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 4096-token sequences and return each piece's position."""
    pieces = packing.tokenize_pieces(read_table(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict on all of them."""
    docs = read_table(spark, data_dir).withColumn("held_out", _fold_id(5) == 0)
    model = language.train(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")
