SELECT * EXCLUDE (as_of, is_clean) FROM customers_by_load WHERE as_of = '2024-02-12' AND is_clean
