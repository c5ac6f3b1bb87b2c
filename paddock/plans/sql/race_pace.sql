-- Pace of every entrant of a race, from the newest lap chart of its session.
WITH newest AS (
    SELECT subsession_id, entries FROM lap_chart_chunks
    QUALIFY row_number() OVER (PARTITION BY subsession_id ORDER BY fetched_at DESC) = 1
),
laps AS (
    SELECT subsession_id, e.group_id AS group_id, e.display_name AS display_name, e.lap_time AS lap_time,
           e.incident IS NOT TRUE AS clean
    FROM (SELECT subsession_id, unnest(entries) AS e FROM newest) WHERE e.lap_time > 0
),
paces AS (
    SELECT subsession_id, group_id, display_name, count(*) AS timed_laps, min(lap_time) AS best_lap,
           count(*) FILTER (clean) AS clean_laps, median(lap_time) FILTER (clean) AS median_clean_lap
    FROM laps GROUP BY ALL
)
SELECT p.*, CASE WHEN median_clean_lap IS NOT NULL THEN
    1 + (SELECT count(*) FROM paces q WHERE q.subsession_id = p.subsession_id AND q.median_clean_lap < p.median_clean_lap)
    END AS pace_rank
FROM paces p
