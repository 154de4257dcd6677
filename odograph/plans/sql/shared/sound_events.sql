SELECT * FROM {{events}} WHERE {{fault}} IS NULL
