-- Minutes between the first and the last searched one that no window covers, joined to ranges.
WITH bounds AS (
    SELECT kind,
        CASE kind
            WHEN 'hourly' THEN triggered_at - INTERVAL 1 HOUR
            WHEN 'backfill' THEN try_strptime(trim(start_param), '%Y-%m-%d %H:%M:%S.%f%z')
            WHEN 'manual' THEN CAST(try_strptime(trim(start_param), '%Y-%m-%dT%H:%MZ') AS TIMESTAMPTZ)
        END AS low,
        CASE kind
            WHEN 'hourly' THEN triggered_at
            WHEN 'backfill' THEN try_strptime(trim(end_param), '%Y-%m-%d %H:%M:%S.%f%z')
            WHEN 'manual' THEN CAST(try_strptime(trim(end_param), '%Y-%m-%dT%H:%MZ') AS TIMESTAMPTZ)
        END AS high
    FROM extraction_runs
),
windows AS (
    -- Whole hours of a backfill touch, so they count as one window.
    SELECT epoch_us(low) // 60000000 AS low,
           CASE kind WHEN 'backfill' THEN (epoch_us(low) + (epoch_us(high) - epoch_us(low)) // 3600000000 * 3600000000) // 60000000
                ELSE epoch_us(high) // 60000000 END AS high
    FROM bounds WHERE low < high
),
minutes AS (SELECT DISTINCT unnest(range(low, high)) AS m FROM windows),
steps AS (SELECT m, lead(m) OVER (ORDER BY m) AS following FROM minutes)
SELECT to_timestamp((m + 1) * 60) AS gap_start, to_timestamp(following * 60) AS gap_end
FROM steps WHERE following > m + 1
