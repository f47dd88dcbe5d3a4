SELECT * EXCLUDE (sla_status) FROM vw_sla_status
