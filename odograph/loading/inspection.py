"""Profile CSV files before loading them, without reading or modifying any stored table."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators.file_profile import profile_files
from odograph.runtime import scratch_scope
from odograph.sources.csv_files import read_lines
from odograph.sources.outputs import write_output


def profile_csv(spark: SparkSession, path: str, location: str) -> DataFrame:
    """Profile a CSV file, or every file under a directory, using each file's own header.

    Writes the results of `profile_files` to subdirectories of `location` and returns `measures`.
    """

    def write_result(name: str, df: DataFrame) -> DataFrame:
        return write_output(df, f"{location}/{name}")

    with scratch_scope(spark):
        return write_result(
            "measures", profile_files(read_lines(spark, path), write_result)
        )
