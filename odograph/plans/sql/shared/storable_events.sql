SELECT * FROM {{enrich_events}} ANTI JOIN {{constraint_violations}} USING (ingest_seq)
