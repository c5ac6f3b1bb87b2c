-- Detail payloads kept per searched session; a failed call skips the later ones.
-- Result acceptance: a body must be a JSON array; an element must be an object with an integer
-- subsession_id whose phases and entrants carry integer, boolean and double fields of fitting JSON types.
WITH readable AS (
    SELECT file_name, landed_at, CAST(body AS JSON[]) AS elements
    FROM result_files
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
elements AS (
    SELECT file_name, landed_at, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS element_index
    FROM readable
),
phases AS (
    SELECT file_name, landed_at, element_index, unnest(CAST(e->'session_results' AS JSON[])) AS p
    FROM elements
    WHERE json_type(e) = 'OBJECT' AND json_type(e->'session_results') = 'ARRAY'
),
phase_ok AS (
    SELECT file_name, landed_at, element_index,
           bool_and(json_type(p) IN ('OBJECT', 'NULL')
                    AND coalesce(json_type(p->'simsession_number') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(p->'simsession_type') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(p->'simsession_subtype') IN ('BIGINT', 'UBIGINT', 'NULL'), true) AND coalesce(json_type(p->'results') IN ('ARRAY', 'NULL'), true)) AS ok
    FROM phases
    GROUP BY ALL
),
entrants AS (
    SELECT file_name, landed_at, element_index, unnest(CAST(p->'results' AS JSON[])) AS r
    FROM phases
    WHERE json_type(p) = 'OBJECT' AND json_type(p->'results') = 'ARRAY'
),
entrant_ok AS (
    SELECT file_name, landed_at, element_index,
           bool_and(json_type(r) IN ('OBJECT', 'NULL')
                    AND coalesce(json_type(r->'cust_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'club_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'friend') IN ('BOOLEAN', 'NULL'), true)
                    AND coalesce(json_type(r->'ai') IN ('BOOLEAN', 'NULL'), true)
                    AND coalesce(json_type(r->'car_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'car_class_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'position') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'finish_position') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'finish_position_in_class') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'starting_position') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'starting_position_in_class') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'laps_complete') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'laps_lead') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'opt_laps_complete') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'incidents') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'interval') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'class_interval') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'reason_out_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'weight_penalty_kg') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'average_lap') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'best_lap_num') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'best_lap_time') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'best_nlaps_num') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'best_nlaps_time') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'qual_lap_time') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'best_qual_lap_num') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'best_qual_lap_time') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'champ_points') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'aggregate_champ_points') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'club_points') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'league_points') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'league_agg_points') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'drop_race') IN ('BOOLEAN', 'NULL'), true)
                    AND coalesce(json_type(r->'multiplier') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'oldi_rating') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'newi_rating') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'old_ttrating') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'new_ttrating') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'old_license_level') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'new_license_level') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'old_sub_level') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'new_sub_level') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'old_cpi') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'new_cpi') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'license_change_oval') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'license_change_road') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'watched') IN ('BOOLEAN', 'NULL'), true)
                    AND coalesce(json_type(r->'max_pct_fuel_fill') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
                    AND coalesce(json_type(r->'division') IN ('BIGINT', 'UBIGINT', 'NULL'), true)) AS ok
    FROM entrants
    GROUP BY ALL
),
screened AS (
    SELECT el.file_name, el.landed_at, el.element_index, el.e,
           json_type(el.e) = 'OBJECT'
           AND json_type(el.e->'subsession_id') IN ('BIGINT', 'UBIGINT')
           AND coalesce(json_type(el.e->'session_results') IN ('ARRAY', 'NULL'), true)
           AND coalesce(po.ok, true) AND coalesce(eo.ok, true) AS accepted
    FROM elements el
    LEFT JOIN phase_ok po USING (file_name, landed_at, element_index)
    LEFT JOIN entrant_ok eo USING (file_name, landed_at, element_index)
),
asked AS (SELECT DISTINCT subsession_id FROM search_hits),
results_ok AS (SELECT DISTINCT CAST(e->>'subsession_id' AS BIGINT) AS subsession_id FROM screened WHERE accepted),
laps_ok AS (SELECT DISTINCT subsession_id FROM lap_chart_chunks),
logs_ok AS (SELECT DISTINCT subsession_id FROM event_log_chunks),
flags AS (
    SELECT a.subsession_id,
           r.subsession_id IS NOT NULL AS result_ok,
           l.subsession_id IS NOT NULL AS lap_ok,
           g.subsession_id IS NOT NULL AS log_ok
    FROM asked a
    LEFT JOIN results_ok r ON a.subsession_id = r.subsession_id
    LEFT JOIN laps_ok l ON a.subsession_id = l.subsession_id
    LEFT JOIN logs_ok g ON a.subsession_id = g.subsession_id
)
SELECT subsession_id, 'result' AS kind FROM flags WHERE result_ok
UNION ALL
SELECT subsession_id, 'lap_chart' FROM flags WHERE result_ok AND lap_ok
UNION ALL
SELECT subsession_id, 'event_log' FROM flags WHERE result_ok AND lap_ok AND log_ok
