SELECT * EXCLUDE (as_of, is_clean) FROM customers_by_load WHERE as_of = '9999-12-31' AND is_clean
