epoch_us(received_at) - epoch_us(event_time)
