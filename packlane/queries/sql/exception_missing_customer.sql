FROM exception_log WHERE error_type = 'MISSING_CUSTOMER'
