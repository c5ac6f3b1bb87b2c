-- Hourly search windows of every run request: hourly runs take the hour ending at their trigger,
-- backfill ranges are cut into whole hours from their start, manual ranges give one window.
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
)
SELECT run_id, kind, window_start, window_end,
       strftime(window_start, '%Y-%m-%d_%H-%M-%S') AS window_label,
       strftime(window_start, '%Y-%m-%dT%H:%MZ') AS api_begin,
       strftime(window_end, '%Y-%m-%dT%H:%MZ') AS api_end
FROM windows
