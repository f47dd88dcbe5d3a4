"""Order-fulfilment ELT and analytics on PySpark: from staged CSV files to KPIs."""
