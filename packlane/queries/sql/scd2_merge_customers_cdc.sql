FROM scd2_customers_from_feed EXCEPT ALL FROM scd2_new_versions
