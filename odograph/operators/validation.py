"""Split a batch of raw events into accepted and quarantined events.

Rejection is by event id: if any row fails, all rows with that `tracking_id` are rejected, including
the original of a duplicated event. Null ids are treated as a single id. Any `extra_rules` are
evaluated together with the built-in rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odograph.functions.faults import (
    DUPLICATE_RULE_CODE,
    REJECTION_REASONS,
    QualityRule,
    failure,
    rejection_reason,
    first_failure,
    is_incomplete,
    is_valid_event,
    row_quality_rules,
)
from odograph.operators.joins import SkewAwareLookup, get_first_per_key
from odograph.schemas import DEDUP_KEY


def _duplicate_rule(is_duplicate: Column) -> QualityRule:
    return QualityRule(
        DUPLICATE_RULE_CODE, REJECTION_REASONS[DUPLICATE_RULE_CODE], is_duplicate
    )


def find_rule_failures(
    events: DataFrame, extra_rules: Sequence[QualityRule] = ()
) -> DataFrame:
    """Return one row per input row and failed rule."""
    is_complete = ~is_incomplete()
    duplicate_keys = (
        events.where(is_complete)
        .groupBy(*DEDUP_KEY)
        .agg(F.min("ingest_seq").alias("original_seq"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    is_duplicate = is_complete & (F.col("ingest_seq") > F.col("original_seq"))
    rules = [*row_quality_rules(), _duplicate_rule(is_duplicate), *extra_rules]
    return (
        SkewAwareLookup(events, duplicate_keys, DEDUP_KEY)
        .join("left")
        .withColumn("failure", F.explode(F.array(*map(failure, rules))))
        .where("failure IS NOT NULL")
        .select("ingest_seq", "tracking_id", "failure.*")
    )


def _find_rejected_ids(
    events: DataFrame, extra_rules: Sequence[QualityRule] = ()
) -> DataFrame:
    """Return the ids with an invalid or duplicate row, aggregating only the key columns."""
    return (
        events.groupBy(*DEDUP_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.bool_and(is_valid_event(extra_rules)).alias("passes"),
        )
        .where("copies > 1 OR NOT passes")
        .select("tracking_id")
        .distinct()
    )


def _build_rejected_id_lookup(
    events: DataFrame, extra_rules: Sequence[QualityRule]
) -> SkewAwareLookup:
    return SkewAwareLookup(
        events, _find_rejected_ids(events, extra_rules), ["tracking_id"], few_match=True
    )


def _deduplicate_rejections(
    rejected: DataFrame, extra_rules: Sequence[QualityRule]
) -> DataFrame:
    """Return the first row to fail each id's highest-priority failed rule, in a single scan.

    Only the top two rows per deduplication key are needed. A row that fails a rule with higher
    priority than the duplicate rule ranks first and takes precedence. Otherwise, rows rank in
    ingestion order and the second is flagged as the duplicate.
    """
    row_failure = first_failure([*row_quality_rules(), *extra_rules])
    rule_priority = F.least(row_failure["rule_code"], F.lit(DUPLICATE_RULE_CODE))
    dedup_window = Window.partitionBy(*DEDUP_KEY).orderBy(rule_priority, "ingest_seq")
    duplicate_failure = failure(_duplicate_rule(F.col("_copy") == 2))
    failed_rows = (
        rejected.withColumn("_copy", F.row_number().over(dedup_window))
        .where("_copy <= 2")
        .withColumn("failure", F.coalesce(duplicate_failure, row_failure))
        .where("failure IS NOT NULL")
    )
    first_per_id = get_first_per_key(
        failed_rows, ["tracking_id"], ["failure.rule_code", "ingest_seq"]
    )
    return first_per_id.select(*rejected.columns, "failure.error_reason")


def validate(
    events: DataFrame, extra_rules: Sequence[QualityRule] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the clean events and the quarantine rejects, computing the rejected ids only once."""
    lookup = _build_rejected_id_lookup(events, extra_rules)
    return lookup.join("left_anti"), _deduplicate_rejections(
        lookup.join("left_semi"), extra_rules
    )


def get_clean_events(
    events: DataFrame, extra_rules: Sequence[QualityRule] = ()
) -> DataFrame:
    """Return the events whose id is not rejected by any rule."""
    return _build_rejected_id_lookup(events, extra_rules).join("left_anti")


def get_quarantine_rejects(
    events: DataFrame, extra_rules: Sequence[QualityRule] = ()
) -> DataFrame:
    """Return one row per rejected id, with its `error_reason`.

    The selected row is the first to fail the id's highest-priority failed rule.
    """
    return validate(events, extra_rules)[1]


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return the rows that fail a row-level rule, with the highest-priority `error_reason`."""
    return events.where(~is_valid_event()).withColumn(
        "error_reason", rejection_reason()
    )


def deduplicate_valid_events(
    events: DataFrame, extra_rules: Sequence[QualityRule] = ()
) -> DataFrame:
    """Validate each row independently and keep the first valid row per deduplication key."""
    return get_first_per_key(
        events.where(is_valid_event(extra_rules)), DEDUP_KEY, ["ingest_seq"]
    )


def get_clean_events_keep_first(events: DataFrame) -> DataFrame:
    """Deduplicate valid events, setting `is_recovered` on rows that rejection by id would drop."""
    rejected_ids = _find_rejected_ids(events).withColumn("is_recovered", F.lit(True))
    flagged = SkewAwareLookup(events, rejected_ids, ["tracking_id"]).join("left")
    return deduplicate_valid_events(flagged).fillna({"is_recovered": False})


def compute_error_distribution(
    events: DataFrame, batch_col: str = "file_date"
) -> DataFrame:
    """Count rejected ids and removed rows per batch and error reason."""
    return (
        _summarise_failures_per_id(events, batch_col)
        .where("failure IS NOT NULL")
        .groupBy(batch_col, "failure.error_reason")
        .agg(
            F.count("*").alias("rejected_records"), F.sum("rows").alias("removed_rows")
        )
    )


def summarise_batches(events: DataFrame, batch_col: str = "file_date") -> DataFrame:
    """Count total rows, accepted rows and rejected ids per batch.

    Rejections are counted by id, so accepted and rejected counts may not sum to the total.
    """
    accepted_rows = F.when(F.isnull("failure"), F.col("rows")).otherwise(0)
    return (
        _summarise_failures_per_id(events, batch_col)
        .groupBy(batch_col)
        .agg(
            F.sum("rows").alias("total_records"),
            F.sum(accepted_rows).alias("accepted_records"),
            F.count("failure").alias("rejected_records"),
        )
    )


def _summarise_failures_per_id(events: DataFrame, batch_col: str) -> DataFrame:
    """Return the row count (`rows`) and highest-priority `failure` per batch and id.

    Rule results are boolean flags so that both aggregations use hash aggregation. An incomplete row
    may count as a duplicate here, which is harmless: the completeness rule has higher priority and
    determines the error reason.
    """
    flags = {rule.code: F.bool_or(rule.fails) for rule in row_quality_rules()}
    flags[DUPLICATE_RULE_CODE] = F.count("*") > 1
    event_flags = events.groupBy(batch_col, *DEDUP_KEY).agg(
        F.count("*").alias("rows"),
        *(flag.alias(f"fails_{code}") for code, flag in flags.items()),
    )
    id_rules = [
        QualityRule(code, REJECTION_REASONS[code], F.bool_or(f"fails_{code}"))
        for code in flags
    ]
    return event_flags.groupBy(batch_col, "tracking_id").agg(
        F.sum("rows").alias("rows"), first_failure(id_rules).alias("failure")
    )
