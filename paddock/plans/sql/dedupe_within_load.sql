-- One row per result key and load: the greatest row by every other column.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY subsession_id, simsession_number, simsession_type, cust_id, loaddate
        ORDER BY "simsession_name" DESC NULLS LAST,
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
) WHERE rn = 1
