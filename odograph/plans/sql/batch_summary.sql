SELECT
    file_date,
    sum(n)::BIGINT AS total_records,
    sum(if(error_reason IS NULL, n, 0))::BIGINT AS accepted_records,
    count(error_reason) AS rejected_records
FROM {{file_verdicts}}
GROUP BY ALL
