"""KPIs and analytical views, defined as lazy DataFrame transformations of the clean tables."""
