-- Forecast points of every (schedule key, forecast link) pair, from the newest successful response of the link.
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
),
pairs AS (
    SELECT DISTINCT key_series_season_schedule, s->'weather'->>'weather_url' AS weather_url
    FROM keyed
    WHERE (s->'weather'->>'weather_url') IS NOT NULL
),
responses AS (
    SELECT weather_url, TRY_CAST(body AS JSON[]) AS points
    FROM (SELECT *, row_number() OVER (PARTITION BY weather_url ORDER BY fetched_at DESC) AS rn
          FROM forecast_responses WHERE status = 200)
    WHERE rn = 1
),
exploded AS (
    SELECT p.key_series_season_schedule, p.weather_url,
           unnest(r.points) AS e, generate_subscripts(r.points, 1) - 1 AS point_index
    FROM pairs p JOIN responses r ON p.weather_url = r.weather_url
)
SELECT key_series_season_schedule, weather_url, CAST(point_index AS INTEGER) AS point_index,
       TRY_CAST(e->>'time_offset' AS BIGINT) AS "time_offset",
       TRY_CAST(e->>'timestamp' AS TIMESTAMPTZ) AS forecast_time,
       TRY_CAST(e->>'is_sun_up' AS BOOLEAN) AS "is_sun_up",
       TRY_CAST(e->>'affects_session' AS BOOLEAN) AS "affects_session",
       TRY_CAST(e->>'air_temp' AS BIGINT) AS "air_temp",
       TRY_CAST(e->>'pressure' AS BIGINT) AS "pressure",
       TRY_CAST(e->>'wind_speed' AS BIGINT) AS "wind_speed",
       TRY_CAST(e->>'wind_dir' AS BIGINT) AS "wind_dir",
       TRY_CAST(e->>'precip_chance' AS BIGINT) AS "precip_chance",
       TRY_CAST(e->>'precip_amount' AS BIGINT) AS "precip_amount",
       TRY_CAST(e->>'allow_precip' AS BOOLEAN) AS "allow_precip",
       TRY_CAST(e->>'cloud_cover' AS BIGINT) AS "cloud_cover",
       TRY_CAST(e->>'rel_humidity' AS BIGINT) AS "rel_humidity"
FROM exploded
