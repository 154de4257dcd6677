SELECT column_name, row_count, row_count - filled AS null_count
FROM (
    UNPIVOT (
        SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (ingest_seq, file_date)))
        FROM telemetry_raw
    )
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
