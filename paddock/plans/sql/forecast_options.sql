-- Forecast options of the schedules that have them.
WITH schedules AS (
    SELECT fetched_at, unnest(CAST(json_extract(doc, '$.schedules') AS JSON[])) AS s
    FROM season_docs
),
keyed AS (
    SELECT fetched_at, s,
           TRY_CAST(s->>'season_id' AS BIGINT) AS season_id,
           TRY_CAST(s->>'race_week_num' AS BIGINT) AS race_week_num,
           CAST(('0x' || substr(md5(CAST(TRY_CAST(s->>'season_id' AS BIGINT) AS VARCHAR) || ':'
                 || CAST(TRY_CAST(s->>'race_week_num' AS BIGINT) AS VARCHAR)), 1, 15)) AS BIGINT)
               AS key_series_season_schedule
    FROM schedules
)
SELECT key_series_season_schedule, season_id, race_week_num, fetched_at,
       TRY_CAST(s->'weather'->'forecast_options'->>'forecast_type' AS BIGINT) AS "forecast_type",
       TRY_CAST(s->'weather'->'forecast_options'->>'precipitation' AS BIGINT) AS "precipitation",
       TRY_CAST(s->'weather'->'forecast_options'->>'skies' AS BIGINT) AS "skies",
       TRY_CAST(s->'weather'->'forecast_options'->>'temperature' AS BIGINT) AS "temperature",
       TRY_CAST(s->'weather'->'forecast_options'->>'weather_seed' AS BIGINT) AS "weather_seed"
FROM keyed
WHERE json_type(s->'weather'->'forecast_options') = 'OBJECT'
