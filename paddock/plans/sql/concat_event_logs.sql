-- Every event-log entry of every response, unchanged, duplicates kept.
SELECT e.subsession_id, e.simsession_number, e.session_time, e.event_seq, e.event_code, e.group_id,
       e.cust_id, e.display_name, e.lap_number, e.description, e.message
FROM event_log_chunks c, unnest(c.entries) AS u(e)
