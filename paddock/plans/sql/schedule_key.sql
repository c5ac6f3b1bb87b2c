-- Stable key of every distinct (season, week) among the schedules of all season documents:
-- the first 15 hex digits of md5('season:week') read as an integer.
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
SELECT DISTINCT season_id, race_week_num, key_series_season_schedule
FROM keyed
WHERE season_id IS NOT NULL AND race_week_num IS NOT NULL
