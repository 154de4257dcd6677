SELECT e.*, r.error_reason
FROM {{events}} e JOIN {{all_rejections}} r USING (ingest_seq)
QUALIFY 1 = row_number() OVER (PARTITION BY e.tracking_id ORDER BY r.rule_code, ingest_seq)
