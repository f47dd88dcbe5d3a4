"""Models trained on the clean tables: late-shipment risk, lead times, volumes and outliers."""
