-- Versioned weekly schedules keyed by season and week: each download day is one load applied in date order; a row is kept in the first load that
-- holds its content (repeats inside that load stay) and stamped with that load's latest fetch time.
WITH docs AS (
    SELECT fetched_at, json_transform(doc, '{"schedules": [{"season_id": "BIGINT", "race_week_num": "BIGINT", "car_restrictions": ["VARCHAR"], "category": "VARCHAR", "category_id": "BIGINT", "enable_pitlane_collisions": "BOOLEAN", "full_course_cautions": "BOOLEAN", "practice_length": "BIGINT", "qual_attached": "BOOLEAN", "qualify_laps": "BIGINT", "qualify_length": "BIGINT", "race_lap_limit": "BIGINT", "race_time_descriptors": [{"repeating": "BOOLEAN", "session_minutes": "BIGINT", "session_times": ["VARCHAR"], "super_session": "BOOLEAN"}], "race_time_limit": "VARCHAR", "race_week_cars": [{"car_id": "BIGINT", "car_name": "VARCHAR", "car_name_abbreviated": "VARCHAR"}], "restart_type": "VARCHAR", "schedule_name": "VARCHAR", "season_name": "VARCHAR", "series_id": "BIGINT", "series_name": "VARCHAR", "short_parade_lap": "BOOLEAN", "special_event_type": "VARCHAR", "start_date": "DATE", "start_type": "VARCHAR", "start_zone": "BOOLEAN", "track": {"category": "VARCHAR", "category_id": "BIGINT", "track_id": "BIGINT", "track_name": "VARCHAR"}, "track_state": {"leave_marbles": "BOOLEAN"}, "warmup_length": "BIGINT"}]}') AS d FROM season_docs
),
schedules AS (
    SELECT fetched_at, unnest(d.schedules) AS s FROM docs
),
rows AS (
    SELECT CAST(('0x' || substr(md5(CAST(s.season_id AS VARCHAR) || ':' || CAST(s.race_week_num AS VARCHAR)), 1, 15))
                AS BIGINT) AS key_series_season_schedule,
           s."season_id" AS "season_id", s."race_week_num" AS "race_week_num", s."car_restrictions" AS "car_restrictions", s."category" AS "category", s."category_id" AS "category_id", s."enable_pitlane_collisions" AS "enable_pitlane_collisions", s."full_course_cautions" AS "full_course_cautions", s."practice_length" AS "practice_length", s."qual_attached" AS "qual_attached", s."qualify_laps" AS "qualify_laps", s."qualify_length" AS "qualify_length", s."race_lap_limit" AS "race_lap_limit", s."race_time_descriptors" AS "race_time_descriptors", s."race_time_limit" AS "race_time_limit", s."race_week_cars" AS "race_week_cars", s."restart_type" AS "restart_type", s."schedule_name" AS "schedule_name", s."season_name" AS "season_name", s."series_id" AS "series_id", s."series_name" AS "series_name", s."short_parade_lap" AS "short_parade_lap", s."special_event_type" AS "special_event_type", s."start_date" AS "start_date", s."start_type" AS "start_type", s."start_zone" AS "start_zone", s."track" AS "track", s."track_state" AS "track_state", s."warmup_length" AS "warmup_length",
           fetched_at
    FROM schedules
),
loads AS (
    SELECT *, CAST(fetched_at AS DATE) AS load_day FROM rows
),
stamps AS (
    SELECT load_day, max(fetched_at) AS loaddate FROM loads GROUP BY load_day
),
firsts AS (
    SELECT *, min(load_day) OVER (PARTITION BY "key_series_season_schedule", "season_id", "race_week_num", "car_restrictions", "category", "category_id", "enable_pitlane_collisions", "full_course_cautions", "practice_length", "qual_attached", "qualify_laps", "qualify_length", "race_lap_limit", "race_time_descriptors", "race_time_limit", "race_week_cars", "restart_type", "schedule_name", "season_name", "series_id", "series_name", "short_parade_lap", "special_event_type", "start_date", "start_type", "start_zone", "track", "track_state", "warmup_length") AS first_day FROM loads
)
SELECT f."key_series_season_schedule", f."season_id", f."race_week_num", f."car_restrictions", f."category", f."category_id", f."enable_pitlane_collisions", f."full_course_cautions", f."practice_length", f."qual_attached", f."qualify_laps", f."qualify_length", f."race_lap_limit", f."race_time_descriptors", f."race_time_limit", f."race_week_cars", f."restart_type", f."schedule_name", f."season_name", f."series_id", f."series_name", f."short_parade_lap", f."special_event_type", f."start_date", f."start_type", f."start_zone", f."track", f."track_state", f."warmup_length", s.loaddate
FROM firsts f JOIN stamps s ON f.load_day = s.load_day
WHERE f.load_day = f.first_day
