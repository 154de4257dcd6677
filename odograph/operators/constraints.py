"""Validate rows against a table's constraints and cast them to its schema."""

import re
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.clock import timestamp_ntz_literal
from odograph.schemas import TableSpec

_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def _build_violation_exprs(spec: TableSpec, columns: Iterable[str]) -> dict[str, str]:
    """Map each constrained column to a SQL expression for its violation type, or null if valid."""
    exprs = {}
    for name in columns:
        data_type, checks = spec.types.get(name, ""), {}
        if name in spec.required:
            checks["missing"] = f"{name} IS NULL"
        if name in spec.uuids:
            checks["format"] = f"{name} NOT RLIKE r'{_UUID_PATTERN}'"
        if name in spec.max_lengths:
            checks["length"] = f"length({name}) > {spec.max_lengths[name]}"
        if data_type == "int":
            checks["range"] = f"{name} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
            precision, scale = map(int, decimal_match.groups())
            overflow_threshold = f"{'9' * (precision - scale)}.{'9' * scale}5"
            checks["range"] = f"abs({name}) >= {overflow_threshold}"
        if checks:
            branches = " ".join(
                f"WHEN {sql} THEN '{violation}'" for violation, sql in checks.items()
            )
            exprs[name] = f"CASE {branches} END"
    return exprs


def violation_reason(spec: TableSpec, columns: Iterable[str]) -> Column:
    """Return a row's constraint violations in `columns`, such as `speed: range`; null if valid."""
    violations = ", ".join(
        f"'{name}: ' || {expr}"
        for name, expr in _build_violation_exprs(spec, columns).items()
    )
    return F.expr(f"nullif(concat_ws(', ', {violations}), '')")


def with_violation_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a `refusal` column with the violations in all columns that `df` shares with the table.

    Tables that update rows also reject duplicate keys within a batch, as the upsert is ambiguous.
    """
    reasons = [violation_reason(spec, df.columns)]
    if not spec.append_only:
        key_count = F.count("*").over(Window.partitionBy(*spec.key))
        reasons.append(F.when(key_count > 1, "key: repeated"))
    return df.withColumn("refusal", F.coalesce(*reasons))


def find_constraint_violations(
    df: DataFrame, spec: TableSpec, row_id: str = "ingest_seq"
) -> DataFrame:
    """Return one row per invalid value, with `problem` set to missing, format, length or range."""
    exprs = _build_violation_exprs(spec, df.columns)
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in exprs.items())
    return (
        df.where(f"coalesce({', '.join(exprs.values())}) IS NOT NULL")
        .selectExpr(
            row_id, f"stack({len(exprs)}, {stack_args}) AS (column_name, problem)"
        )
        .where("problem IS NOT NULL")
    )


def cast_to_table_types(spec: TableSpec, columns: Iterable[str]) -> list[Column]:
    """Cast `columns` to the table's types, lowercasing UUIDs and rounding half away from zero."""
    return [
        (
            F.expr(f"lower({name}) AS {name}")
            if name in spec.uuids
            else F.expr(f"try_cast({name} AS {spec.types[name]}) AS {name}")
        )
        for name in columns
    ]


def conform_to_schema(df: DataFrame, spec: TableSpec, load_time: datetime) -> DataFrame:
    """Cast validated rows to the table's schema, filling missing columns with their defaults."""
    existing_columns = set(df.columns)
    defaults = {
        name: F.lit(spec.defaults.get(name))
        for name in spec.types
        if name not in existing_columns
    }
    filled = df.withColumns(
        {**defaults, spec.load_time_column: timestamp_ntz_literal(load_time)}
    )
    return filled.select(*cast_to_table_types(spec, spec.types))
