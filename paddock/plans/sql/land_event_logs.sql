-- Event-log entries with the UTC hour in which their own session finished.
WITH sessions AS (
    SELECT subsession_id, TRY_CAST(end_time AS TIMESTAMPTZ) AS end_time
    FROM (SELECT *, row_number() OVER (PARTITION BY subsession_id ORDER BY landed_at DESC) AS rn FROM search_hits)
    WHERE rn = 1
),
rows AS (
SELECT e.subsession_id, e.simsession_number, e.session_time, e.event_seq, e.event_code, e.group_id,
       e.cust_id, e.display_name, e.lap_number, e.description, e.message
FROM event_log_chunks c, unnest(c.entries) AS u(e)
)
SELECT r.*, strftime(date_trunc('hour', s.end_time), '%Y-%m-%d_%H-%M-%S') AS window_label
FROM rows r LEFT JOIN sessions s ON r.subsession_id = s.subsession_id
