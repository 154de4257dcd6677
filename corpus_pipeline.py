"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve the input columns. Stages that compare documents drop rows
with a null `doc_id` and treat rows with the same ID as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odograph.llm import decontamination, language, line_dedup, minhash, packing
from odograph.llm.corpus import deduplicate_by_id
from odograph.llm.queries import read_table
from odograph.operators.joins import SkewAwareLookup
from odograph.runtime import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and drop documents that clearly match no language.

    Texts that are null or contain no letters are dropped. If no document has a `lang` label to
    train on, the result is empty.
    """
    return language.filter_known_languages(docs, language.train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank."""
    return line_dedup.deduplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group of documents sharing 80% of their five-word shingles."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, minhash.group_near_duplicates(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of any item in `benchmark.parquet`."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(
        docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence."""
    return packing.pack_pieces(packing.tokenize_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing each intermediate result."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = excluded_docs.select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    ).distinct()
    return SkewAwareLookup(docs, excluded_ids, ["doc_id"]).join("left_anti")
