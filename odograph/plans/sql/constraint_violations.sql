SELECT ingest_seq, breach[1] AS column_name, breach[2] AS problem
FROM (SELECT ingest_seq, unnest({{violations}}) AS breach FROM {{clean_events}})
