-- Weather summaries of the schedules that have one.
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
       TRY_CAST(s->'weather'->'weather_summary'->>'max_precip_rate' AS DOUBLE) AS "max_precip_rate",
       TRY_CAST(s->'weather'->'weather_summary'->>'precip_chance' AS BIGINT) AS "precip_chance",
       TRY_CAST(s->'weather'->'weather_summary'->>'summary_text' AS VARCHAR) AS "summary_text"
FROM keyed
WHERE json_type(s->'weather'->'weather_summary') = 'OBJECT'
