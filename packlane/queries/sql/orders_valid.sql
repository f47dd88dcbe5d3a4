FROM orders_clean SEMI JOIN customers_clean USING (customer_id)
