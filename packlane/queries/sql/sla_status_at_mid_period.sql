SELECT * EXCLUDE (as_of, order_date) FROM sla_status_by_load WHERE as_of = '2024-02-12'
