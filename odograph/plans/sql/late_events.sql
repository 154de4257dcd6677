SELECT *, {{delay_us}} AS delay_microseconds
FROM {{events}}
WHERE {{is_late}}
ORDER BY delay_microseconds DESC, ingest_seq
