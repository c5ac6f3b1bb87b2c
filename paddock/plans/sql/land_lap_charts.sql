-- Lap-chart entries with the UTC hour in which their session finished.
WITH sessions AS (
    SELECT subsession_id, TRY_CAST(end_time AS TIMESTAMPTZ) AS end_time
    FROM (SELECT *, row_number() OVER (PARTITION BY subsession_id ORDER BY landed_at DESC) AS rn FROM search_hits)
    WHERE rn = 1
),
rows AS (
SELECT c.subsession_id, c.fetched_at, e.group_id, e.cust_id, e.display_name, e.lap_number, e.flags, e.incident,
       e.session_time, e.lap_time, e.lap_position, e."interval", e.interval_units, e.car_number,
       e.personal_best_lap, e.fastest_lap, e.lap_events
FROM lap_chart_chunks c, unnest(c.entries) AS u(e)
)
SELECT r.*, strftime(date_trunc('hour', s.end_time), '%Y-%m-%d_%H-%M-%S') AS window_label
FROM rows r LEFT JOIN sessions s ON r.subsession_id = s.subsession_id
