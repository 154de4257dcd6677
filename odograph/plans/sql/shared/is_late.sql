received_at > event_time + INTERVAL 5 MINUTES
