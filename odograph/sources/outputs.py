"""Output for downstream tools: plain Parquet directories containing only the current rows.

Output is written to a staging directory and then renamed into place. Previous data is moved to a
sibling `_replaced` directory and never deleted, so an interrupted write loses nothing.
"""

import uuid

from pyspark.sql import DataFrame

from odograph.sources.files import Folder


def write_output(
    df: DataFrame, path: str, by: str | None = None, keep_others: bool = False
) -> DataFrame:
    """Overwrite the directory `path` with `df`, and read it back.

    If `by` is given, the output is partitioned by that column. If `keep_others` is also set,
    existing partitions that are absent from `df` are preserved (dynamic partition overwrite).
    """
    spark = df.sparkSession
    parent, name = Folder(spark, path).parent_and_name()
    version = f"{name}-{uuid.uuid4().hex}"
    staging_dir = f"_drafts/{version}"
    backup_dir = f"_replaced/{version}"
    partitions = []
    if by:
        df.hint("rebalance", by).write.partitionBy(by).parquet(
            f"{parent.path}/{staging_dir}"
        )
        partitions = [
            entry for entry in parent.names(staging_dir) if entry.startswith(f"{by}=")
        ]
    if not partitions:
        # Even for an empty DataFrame, this writes a file from which readers can get the schema.
        (df.limit(0) if by else df).write.mode("append").parquet(
            f"{parent.path}/{staging_dir}"
        )

    is_dynamic = keep_others and any(
        entry.startswith(f"{by}=") for entry in parent.names(name)
    )
    for partition in partitions if is_dynamic else [""]:
        if parent.exists(f"{name}/{partition}"):
            parent.move(f"{name}/{partition}", f"{backup_dir}/{partition}")
        parent.move(f"{staging_dir}/{partition}", f"{name}/{partition}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
