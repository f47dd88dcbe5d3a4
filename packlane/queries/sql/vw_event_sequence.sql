SELECT order_id, path AS event_sequence FROM paths_by_load WHERE as_of = '9999-12-31'
