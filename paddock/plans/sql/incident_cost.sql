-- Laps with each kind of race event against the driver's median lap without any event.
WITH laps AS (
    SELECT subsession_id, e.cust_id AS cust_id, e.lap_number AS lap_number, e.lap_time AS lap_time
    FROM (SELECT subsession_id, unnest(entries) AS e FROM lap_chart_chunks
          QUALIFY row_number() OVER (PARTITION BY subsession_id ORDER BY fetched_at DESC) = 1)
    WHERE e.lap_time > 0 AND e.cust_id IS NOT NULL
),
events AS (
    SELECT DISTINCT subsession_id, e.cust_id AS cust_id, e.lap_number AS lap_number, e.event_code AS event_code
    FROM (SELECT subsession_id, unnest(entries) AS e FROM event_log_chunks
          QUALIFY row_number() OVER (PARTITION BY subsession_id ORDER BY fetched_at DESC) = 1)
    WHERE e.simsession_number = 0
),
usual AS (
    SELECT subsession_id, cust_id, median(lap_time) AS usual
    FROM laps ANTI JOIN events USING (subsession_id, cust_id, lap_number) GROUP BY ALL
)
SELECT event_code, count(*) AS affected_laps, count(DISTINCT cust_id) AS drivers, avg(lap_time - usual) AS mean_time_lost
FROM laps JOIN events USING (subsession_id, cust_id, lap_number) JOIN usual USING (subsession_id, cust_id)
GROUP BY event_code
