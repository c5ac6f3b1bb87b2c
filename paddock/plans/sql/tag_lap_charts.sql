-- One row per lap-chart entry, stamped with the fetched session and fetch time.
SELECT c.subsession_id, c.fetched_at, e.group_id, e.cust_id, e.display_name, e.lap_number, e.flags, e.incident,
       e.session_time, e.lap_time, e.lap_position, e."interval", e.interval_units, e.car_number,
       e.personal_best_lap, e.fastest_lap, e.lap_events
FROM lap_chart_chunks c, unnest(c.entries) AS u(e)
