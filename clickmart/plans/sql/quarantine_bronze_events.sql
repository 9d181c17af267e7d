-- Raw events without an event time or an event type, unchanged, with the reason.
SELECT *,
       CASE WHEN event_timestamp IS NULL THEN 'missing event_timestamp' ELSE 'missing event_type' END AS reason
FROM raw_app_events
WHERE event_type IS NULL OR event_timestamp IS NULL
