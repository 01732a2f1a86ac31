SELECT DISTINCT event_id, ts, namespace, audit.* FROM security_events WHERE audit IS NOT NULL
