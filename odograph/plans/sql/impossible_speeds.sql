SELECT * FROM {{events}} WHERE speed NOT BETWEEN 0 AND 150
