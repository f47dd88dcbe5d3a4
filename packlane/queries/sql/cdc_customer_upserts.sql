FROM cdc_customers WHERE action = 'INSERT'
