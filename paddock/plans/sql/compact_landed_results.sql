-- Compacted batch: accepted result documents (see json_rejects for the acceptance rule) unnested to one row per
-- entrant and phase; team members nested under a team entrant stay out.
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
docs AS (
    SELECT file_name, landed_at, json_transform(e, '{"subsession_id": "BIGINT", "session_results": [{"simsession_number": "BIGINT", "simsession_type": "BIGINT", "simsession_type_name": "VARCHAR", "simsession_name": "VARCHAR", "results": [{"cust_id": "BIGINT", "display_name": "VARCHAR", "club_id": "BIGINT", "club_name": "VARCHAR", "club_shortname": "VARCHAR", "country_code": "VARCHAR", "friend": "BOOLEAN", "ai": "BOOLEAN", "car_id": "BIGINT", "car_name": "VARCHAR", "car_class_id": "BIGINT", "car_class_name": "VARCHAR", "car_class_short_name": "VARCHAR", "position": "BIGINT", "finish_position": "BIGINT", "finish_position_in_class": "BIGINT", "starting_position": "BIGINT", "starting_position_in_class": "BIGINT", "laps_complete": "BIGINT", "laps_lead": "BIGINT", "opt_laps_complete": "BIGINT", "incidents": "BIGINT", "interval": "BIGINT", "class_interval": "BIGINT", "reason_out": "VARCHAR", "reason_out_id": "BIGINT", "weight_penalty_kg": "BIGINT", "average_lap": "BIGINT", "best_lap_num": "BIGINT", "best_lap_time": "BIGINT", "best_nlaps_num": "BIGINT", "best_nlaps_time": "BIGINT", "qual_lap_time": "BIGINT", "best_qual_lap_num": "BIGINT", "best_qual_lap_time": "BIGINT", "best_qual_lap_at": "VARCHAR", "champ_points": "BIGINT", "aggregate_champ_points": "BIGINT", "club_points": "BIGINT", "league_points": "BIGINT", "league_agg_points": "BIGINT", "drop_race": "BOOLEAN", "multiplier": "BIGINT", "oldi_rating": "BIGINT", "newi_rating": "BIGINT", "old_ttrating": "BIGINT", "new_ttrating": "BIGINT", "old_license_level": "BIGINT", "new_license_level": "BIGINT", "old_sub_level": "BIGINT", "new_sub_level": "BIGINT", "old_cpi": "DOUBLE", "new_cpi": "DOUBLE", "license_change_oval": "BIGINT", "license_change_road": "BIGINT", "watched": "BOOLEAN", "max_pct_fuel_fill": "BIGINT", "division": "BIGINT", "division_name": "VARCHAR"}]}]}') AS d FROM screened WHERE accepted
),
doc_phases AS (
    SELECT file_name, landed_at, d.subsession_id AS subsession_id, unnest(d.session_results) AS p FROM docs
),
flat AS (
    SELECT file_name, landed_at, subsession_id, p.simsession_number AS simsession_number, p.simsession_name AS simsession_name, p.simsession_type AS simsession_type, p.simsession_type_name AS simsession_type_name,
           unnest(p.results) AS r
    FROM doc_phases
)
SELECT file_name, landed_at, subsession_id, simsession_number, simsession_name, simsession_type, simsession_type_name,
       r."cust_id" AS "cust_id", r."display_name" AS "display_name", r."club_id" AS "club_id", r."club_name" AS "club_name", r."club_shortname" AS "club_shortname", r."country_code" AS "country_code", r."friend" AS "friend", r."ai" AS "ai", r."car_id" AS "car_id", r."car_name" AS "car_name", r."car_class_id" AS "car_class_id", r."car_class_name" AS "car_class_name", r."car_class_short_name" AS "car_class_short_name", r."position" AS "position", r."finish_position" AS "finish_position", r."finish_position_in_class" AS "finish_position_in_class", r."starting_position" AS "starting_position", r."starting_position_in_class" AS "starting_position_in_class", r."laps_complete" AS "laps_complete", r."laps_lead" AS "laps_lead", r."opt_laps_complete" AS "opt_laps_complete", r."incidents" AS "incidents", r."interval" AS "interval", r."class_interval" AS "class_interval", r."reason_out" AS "reason_out", r."reason_out_id" AS "reason_out_id", r."weight_penalty_kg" AS "weight_penalty_kg", r."average_lap" AS "average_lap", r."best_lap_num" AS "best_lap_num", r."best_lap_time" AS "best_lap_time", r."best_nlaps_num" AS "best_nlaps_num", r."best_nlaps_time" AS "best_nlaps_time", r."qual_lap_time" AS "qual_lap_time", r."best_qual_lap_num" AS "best_qual_lap_num", r."best_qual_lap_time" AS "best_qual_lap_time", r."best_qual_lap_at" AS "best_qual_lap_at", r."champ_points" AS "champ_points", r."aggregate_champ_points" AS "aggregate_champ_points", r."club_points" AS "club_points", r."league_points" AS "league_points", r."league_agg_points" AS "league_agg_points", r."drop_race" AS "drop_race", r."multiplier" AS "multiplier", r."oldi_rating" AS "oldi_rating", r."newi_rating" AS "newi_rating", r."old_ttrating" AS "old_ttrating", r."new_ttrating" AS "new_ttrating", r."old_license_level" AS "old_license_level", r."new_license_level" AS "new_license_level", r."old_sub_level" AS "old_sub_level", r."new_sub_level" AS "new_sub_level", r."old_cpi" AS "old_cpi", r."new_cpi" AS "new_cpi", r."license_change_oval" AS "license_change_oval", r."license_change_road" AS "license_change_road", r."watched" AS "watched", r."max_pct_fuel_fill" AS "max_pct_fuel_fill", r."division" AS "division", r."division_name" AS "division_name"
FROM flat
