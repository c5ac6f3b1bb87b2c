-- Newest rating per driver and license category over the whole history.
WITH sessions AS (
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
),
latest_rating AS (
    SELECT cust_id, license_category, license_category_id, display_name,
           CAST(newi_rating AS BIGINT) AS newi_rating, end_time, subsession_id
    FROM (
        SELECT h.*, s.license_category, s.license_category_id, s.end_time,
               row_number() OVER (
                   PARTITION BY h.cust_id, s.license_category
                   ORDER BY s.end_time DESC NULLS LAST, h.subsession_id DESC NULLS LAST,
                            h.simsession_number DESC NULLS LAST, h.loaddate DESC NULLS LAST,
                            h.newi_rating DESC NULLS LAST, h.display_name DESC NULLS LAST
               ) AS rn
        FROM result_history h
        LEFT JOIN sessions s ON h.subsession_id = s.subsession_id
        WHERE h.cust_id <> 0
    ) WHERE rn = 1
)
SELECT * FROM latest_rating
