-- One weather row per schedule of every season download, without its nested children.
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
       TRY_CAST(s->'weather'->>'type' AS BIGINT) AS "type",
       TRY_CAST(s->'weather'->>'temp_units' AS BIGINT) AS "temp_units",
       TRY_CAST(s->'weather'->>'temp_value' AS BIGINT) AS "temp_value",
       TRY_CAST(s->'weather'->>'rel_humidity' AS BIGINT) AS "rel_humidity",
       TRY_CAST(s->'weather'->>'fog' AS BIGINT) AS "fog",
       TRY_CAST(s->'weather'->>'wind_dir' AS BIGINT) AS "wind_dir",
       TRY_CAST(s->'weather'->>'version' AS BIGINT) AS "version",
       TRY_CAST(s->'weather'->>'allow_fog' AS BOOLEAN) AS "allow_fog",
       TRY_CAST(s->'weather'->>'precip_option' AS BIGINT) AS "precip_option"
FROM keyed
