SELECT * FROM {{events}} WHERE event_time > received_at
