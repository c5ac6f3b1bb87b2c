-- Sessions, starts, drivers and new drivers of each series by season and week.
WITH sessions AS (
    SELECT subsession_id, series_id, season_id, race_week_num, TRY_CAST(start_time AS TIMESTAMPTZ) AS start_time
    FROM search_hits QUALIFY row_number() OVER (PARTITION BY subsession_id ORDER BY landed_at DESC) = 1
),
starts AS (
    SELECT DISTINCT s.*, h.cust_id FROM result_history h JOIN sessions s USING (subsession_id)
    WHERE h.cust_id <> 0 AND coalesce(h.simsession_type, 0) = 6 AND coalesce(h.simsession_number, 0) = 0
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, cust_id ORDER BY start_time NULLS LAST, subsession_id) = 1 AS debut
    FROM starts
)
SELECT s.series_id, s.season_id, s.race_week_num, count(DISTINCT s.subsession_id) AS sessions, count(n.cust_id) AS starts,
       count(DISTINCT n.cust_id) AS drivers, count(*) FILTER (n.debut) AS new_drivers
FROM sessions s LEFT JOIN numbered n ON n.subsession_id = s.subsession_id
GROUP BY ALL
