-- The customers as of each load, with the columns of their dimension.
SELECT as_of, customer_id, customer_name, email, phone, segment, city, state FROM customers_by_load
