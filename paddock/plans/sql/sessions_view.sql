-- One row per session: the newest landing of its search hit.
SELECT
    subsession_id,
    license_category,
    CAST(license_category_id AS INTEGER) AS license_category_id,
    TRY_CAST(start_time AS TIMESTAMPTZ) AS start_time,
    TRY_CAST(end_time AS TIMESTAMPTZ) AS end_time,
    CAST(season_year AS INTEGER) AS season_year,
    CAST(season_quarter AS INTEGER) AS season_quarter,
    series_id,
    season_id,
    num_drivers
FROM (
    SELECT *, row_number() OVER (PARTITION BY subsession_id ORDER BY landed_at DESC) AS rn
    FROM search_hits
) WHERE rn = 1
