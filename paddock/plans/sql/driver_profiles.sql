-- Distinct driver profiles of the current results.
WITH current_results AS (
SELECT
    coalesce(CAST("subsession_id" AS BIGINT), 0) AS "subsession_id",
    coalesce(CAST("simsession_number" AS INTEGER), 0) AS "simsession_number",
    coalesce("simsession_name", '') AS "simsession_name",
    coalesce(CAST("simsession_type" AS INTEGER), 0) AS "simsession_type",
    coalesce("simsession_type_name", '') AS "simsession_type_name",
    coalesce(CAST("cust_id" AS BIGINT), 0) AS "cust_id",
    coalesce("display_name", '') AS "display_name",
    coalesce(CAST("club_id" AS INTEGER), 0) AS "club_id",
    coalesce("club_name", '') AS "club_name",
    coalesce("club_shortname", '') AS "club_shortname",
    coalesce("country_code", '') AS "country_code",
    coalesce(CAST("friend" AS SMALLINT), 0)::SMALLINT AS "friend",
    coalesce(CAST("ai" AS SMALLINT), 0)::SMALLINT AS "ai",
    coalesce(CAST("car_id" AS INTEGER), 0) AS "car_id",
    coalesce("car_name", '') AS "car_name",
    coalesce(CAST("car_class_id" AS INTEGER), 0) AS "car_class_id",
    coalesce("car_class_name", '') AS "car_class_name",
    coalesce("car_class_short_name", '') AS "car_class_short_name",
    coalesce(CAST("position" AS INTEGER), 0) AS "position",
    coalesce(CAST("finish_position" AS INTEGER), 0) AS "finish_position",
    coalesce(CAST("finish_position_in_class" AS INTEGER), 0) AS "finish_position_in_class",
    coalesce(CAST("starting_position" AS INTEGER), 0) AS "starting_position",
    coalesce(CAST("starting_position_in_class" AS INTEGER), 0) AS "starting_position_in_class",
    coalesce(CAST("laps_complete" AS INTEGER), 0) AS "laps_complete",
    coalesce(CAST("laps_lead" AS INTEGER), 0) AS "laps_lead",
    coalesce(CAST("opt_laps_complete" AS INTEGER), 0) AS "opt_laps_complete",
    coalesce(CAST("incidents" AS INTEGER), 0) AS "incidents",
    coalesce(CAST("interval" AS DOUBLE), 0.0) AS "interval",
    coalesce(CAST("class_interval" AS DOUBLE), 0.0) AS "class_interval",
    coalesce("reason_out", '') AS "reason_out",
    coalesce(CAST("reason_out_id" AS INTEGER), 0) AS "reason_out_id",
    coalesce(CAST("weight_penalty_kg" AS DOUBLE), 0.0) AS "weight_penalty_kg",
    coalesce(CAST("average_lap" AS DOUBLE), 0.0) AS "average_lap",
    coalesce(CAST("best_lap_num" AS INTEGER), 0) AS "best_lap_num",
    coalesce(CAST("best_lap_time" AS DOUBLE), 0.0) AS "best_lap_time",
    coalesce(CAST("best_nlaps_num" AS INTEGER), 0) AS "best_nlaps_num",
    coalesce(CAST("best_nlaps_time" AS DOUBLE), 0.0) AS "best_nlaps_time",
    coalesce(CAST("qual_lap_time" AS DOUBLE), 0.0) AS "qual_lap_time",
    coalesce(CAST("best_qual_lap_num" AS INTEGER), 0) AS "best_qual_lap_num",
    coalesce(CAST("best_qual_lap_time" AS DOUBLE), 0.0) AS "best_qual_lap_time",
    coalesce(date_trunc('second', "best_qual_lap_at"), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS "best_qual_lap_at",
    coalesce(CAST("champ_points" AS DOUBLE), 0.0) AS "champ_points",
    coalesce(CAST("aggregate_champ_points" AS DOUBLE), 0.0) AS "aggregate_champ_points",
    coalesce(CAST("club_points" AS DOUBLE), 0.0) AS "club_points",
    coalesce(CAST("league_points" AS DOUBLE), 0.0) AS "league_points",
    coalesce(CAST("league_agg_points" AS DOUBLE), 0.0) AS "league_agg_points",
    coalesce(CAST("drop_race" AS SMALLINT), 0)::SMALLINT AS "drop_race",
    coalesce(CAST("multiplier" AS DOUBLE), 0.0) AS "multiplier",
    coalesce(CAST("oldi_rating" AS INTEGER), 0) AS "oldi_rating",
    coalesce(CAST("newi_rating" AS INTEGER), 0) AS "newi_rating",
    coalesce(CAST("old_ttrating" AS INTEGER), 0) AS "old_ttrating",
    coalesce(CAST("new_ttrating" AS INTEGER), 0) AS "new_ttrating",
    coalesce(CAST("old_license_level" AS INTEGER), 0) AS "old_license_level",
    coalesce(CAST("new_license_level" AS INTEGER), 0) AS "new_license_level",
    coalesce(CAST("old_sub_level" AS INTEGER), 0) AS "old_sub_level",
    coalesce(CAST("new_sub_level" AS INTEGER), 0) AS "new_sub_level",
    coalesce("old_cpi", 0.0) AS "old_cpi",
    coalesce("new_cpi", 0.0) AS "new_cpi",
    coalesce(CAST((("license_change_oval" % 256) + 256) % 256 AS SMALLINT), 0)::SMALLINT AS "license_change_oval",
    coalesce(CAST((("license_change_road" % 256) + 256) % 256 AS SMALLINT), 0)::SMALLINT AS "license_change_road",
    coalesce(CAST("watched" AS SMALLINT), 0)::SMALLINT AS "watched",
    coalesce(CAST("max_pct_fuel_fill" AS DOUBLE), 0.0) AS "max_pct_fuel_fill",
    coalesce(date_trunc('second', loaddate), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS loaddate
FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subsession_id, simsession_number, simsession_type, cust_id
        ORDER BY loaddate DESC NULLS LAST,
        "simsession_name" DESC NULLS LAST,
        "simsession_type_name" DESC NULLS LAST,
        "display_name" DESC NULLS LAST,
        "club_id" DESC NULLS LAST,
        "club_name" DESC NULLS LAST,
        "club_shortname" DESC NULLS LAST,
        "country_code" DESC NULLS LAST,
        "friend" DESC NULLS LAST,
        "ai" DESC NULLS LAST,
        "car_id" DESC NULLS LAST,
        "car_name" DESC NULLS LAST,
        "car_class_id" DESC NULLS LAST,
        "car_class_name" DESC NULLS LAST,
        "car_class_short_name" DESC NULLS LAST,
        "position" DESC NULLS LAST,
        "finish_position" DESC NULLS LAST,
        "finish_position_in_class" DESC NULLS LAST,
        "starting_position" DESC NULLS LAST,
        "starting_position_in_class" DESC NULLS LAST,
        "laps_complete" DESC NULLS LAST,
        "laps_lead" DESC NULLS LAST,
        "opt_laps_complete" DESC NULLS LAST,
        "incidents" DESC NULLS LAST,
        "interval" DESC NULLS LAST,
        "class_interval" DESC NULLS LAST,
        "reason_out" DESC NULLS LAST,
        "reason_out_id" DESC NULLS LAST,
        "weight_penalty_kg" DESC NULLS LAST,
        "average_lap" DESC NULLS LAST,
        "best_lap_num" DESC NULLS LAST,
        "best_lap_time" DESC NULLS LAST,
        "best_nlaps_num" DESC NULLS LAST,
        "best_nlaps_time" DESC NULLS LAST,
        "qual_lap_time" DESC NULLS LAST,
        "best_qual_lap_num" DESC NULLS LAST,
        "best_qual_lap_time" DESC NULLS LAST,
        "best_qual_lap_at" DESC NULLS LAST,
        "champ_points" DESC NULLS LAST,
        "aggregate_champ_points" DESC NULLS LAST,
        "club_points" DESC NULLS LAST,
        "league_points" DESC NULLS LAST,
        "league_agg_points" DESC NULLS LAST,
        "drop_race" DESC NULLS LAST,
        "multiplier" DESC NULLS LAST,
        "oldi_rating" DESC NULLS LAST,
        "newi_rating" DESC NULLS LAST,
        "old_ttrating" DESC NULLS LAST,
        "new_ttrating" DESC NULLS LAST,
        "old_license_level" DESC NULLS LAST,
        "new_license_level" DESC NULLS LAST,
        "old_sub_level" DESC NULLS LAST,
        "new_sub_level" DESC NULLS LAST,
        "old_cpi" DESC NULLS LAST,
        "new_cpi" DESC NULLS LAST,
        "license_change_oval" DESC NULLS LAST,
        "license_change_road" DESC NULLS LAST,
        "watched" DESC NULLS LAST,
        "max_pct_fuel_fill" DESC NULLS LAST
    ) AS rn
    FROM result_history
) WHERE rn = 1)
),
driver_profiles AS (
    SELECT DISTINCT cust_id, display_name, club_name, country_code
    FROM current_results WHERE cust_id <> 0
)
SELECT CAST(cust_id AS BIGINT) AS cust_id, display_name, club_name, country_code FROM driver_profiles
