SELECT file_date, error_reason, count(*) AS rejected_records, sum(n)::BIGINT AS removed_rows
FROM {{file_verdicts}}
WHERE error_reason IS NOT NULL
GROUP BY ALL
