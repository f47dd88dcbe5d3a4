SELECT * EXCLUDE (as_of, order_date) FROM sla_status_by_load WHERE as_of = '9999-12-31'
