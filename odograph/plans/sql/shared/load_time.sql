TIMESTAMP '2024-03-12 02:00:00'
