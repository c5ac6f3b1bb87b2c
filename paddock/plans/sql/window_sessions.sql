-- Sessions that finished inside each window's minute-precision API bounds.
WITH bounds AS (
    SELECT run_id, kind,
        CASE kind
            WHEN 'hourly' THEN triggered_at - INTERVAL 1 HOUR
            WHEN 'backfill' THEN try_strptime(trim(start_param), '%Y-%m-%d %H:%M:%S.%f%z')
            WHEN 'manual' THEN CAST(try_strptime(trim(start_param), '%Y-%m-%dT%H:%MZ') AS TIMESTAMPTZ)
        END AS range_start,
        CASE kind
            WHEN 'hourly' THEN triggered_at
            WHEN 'backfill' THEN try_strptime(trim(end_param), '%Y-%m-%d %H:%M:%S.%f%z')
            WHEN 'manual' THEN CAST(try_strptime(trim(end_param), '%Y-%m-%dT%H:%MZ') AS TIMESTAMPTZ)
        END AS range_end
    FROM extraction_runs
),
windows AS (
    SELECT run_id, kind, range_start AS window_start, range_end AS window_end
    FROM bounds WHERE kind IN ('hourly', 'manual') AND range_start < range_end
    UNION ALL
    SELECT run_id, kind, range_start + i * INTERVAL 1 HOUR, range_start + (i + 1) * INTERVAL 1 HOUR
    FROM bounds,
         range(CAST(trunc((epoch_us(range_end) - epoch_us(range_start)) / 3600000000) AS BIGINT)) AS t(i)
    WHERE kind = 'backfill' AND range_start < range_end
),
sessions AS (
    SELECT subsession_id, TRY_CAST(end_time AS TIMESTAMPTZ) AS end_time
    FROM (SELECT *, row_number() OVER (PARTITION BY subsession_id ORDER BY landed_at DESC) AS rn FROM search_hits)
    WHERE rn = 1
)
SELECT w.run_id, w.window_start, s.subsession_id
FROM windows w
JOIN sessions s
  ON s.end_time >= date_trunc('minute', w.window_start) AND s.end_time < date_trunc('minute', w.window_end)
