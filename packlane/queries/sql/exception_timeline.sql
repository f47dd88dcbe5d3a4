FROM exception_log WHERE error_type = 'TIMELINE_ERROR'
