-- Versioned season headers (documents without their schedules): each download day is one load applied in date order; a row is kept in the first load that
-- holds its content (repeats inside that load stay) and stamped with that load's latest fetch time.
WITH docs AS (
    SELECT fetched_at, json_transform(doc, '{"season_id": "BIGINT", "series_id": "BIGINT", "season_name": "VARCHAR", "active": "BOOLEAN", "allowed_season_members": "VARCHAR", "car_class_ids": ["BIGINT"], "car_switching": "BOOLEAN", "car_types": [{"car_type": "VARCHAR"}], "caution_laps_do_not_count": "BOOLEAN", "complete": "BOOLEAN", "cross_license": "BOOLEAN", "distributed_matchmaking": "BOOLEAN", "driver_change_rule": "BIGINT", "driver_changes": "BOOLEAN", "drops": "BIGINT", "enable_pitlane_collisions": "BOOLEAN", "fixed_setup": "BOOLEAN", "green_white_checkered_limit": "BIGINT", "grid_by_class": "BOOLEAN", "hardcore_level": "BIGINT", "has_supersessions": "BOOLEAN", "ignore_license_for_practice": "BOOLEAN", "incident_limit": "BIGINT", "incident_warn_mode": "BIGINT", "incident_warn_param1": "BIGINT", "incident_warn_param2": "BIGINT", "is_heat_racing": "BOOLEAN", "license_group": "BIGINT", "license_group_types": [{"license_group_type": "BIGINT"}], "lucky_dog": "BOOLEAN", "max_team_drivers": "BIGINT", "max_weeks": "BIGINT", "min_team_drivers": "BIGINT", "multiclass": "BOOLEAN", "must_use_diff_tire_types_in_race": "BOOLEAN", "next_race_session": "VARCHAR", "num_fast_tows": "BIGINT", "num_opt_laps": "BIGINT", "official": "BOOLEAN", "op_duration": "BIGINT", "open_practice_session_type_id": "BIGINT", "qualifier_must_start_race": "BOOLEAN", "race_week": "BIGINT", "race_week_to_make_divisions": "BIGINT", "reg_user_count": "BIGINT", "region_competition": "BOOLEAN", "restrict_by_member": "BOOLEAN", "restrict_to_car": "BOOLEAN", "restrict_viewing": "BOOLEAN", "schedule_description": "VARCHAR", "season_quarter": "BIGINT", "season_short_name": "VARCHAR", "season_year": "BIGINT", "send_to_open_practice": "BOOLEAN", "short_parade_lap": "BOOLEAN", "start_date": "VARCHAR", "start_on_qual_tire": "BOOLEAN", "start_zone": "BOOLEAN", "track_types": [{"track_type": "VARCHAR"}], "unsport_conduct_rule_mode": "BIGINT"}') AS d FROM season_docs
),
rows AS (
    SELECT d."season_id" AS "season_id", d."series_id" AS "series_id", d."season_name" AS "season_name", d."active" AS "active", d."allowed_season_members" AS "allowed_season_members", d."car_class_ids" AS "car_class_ids", d."car_switching" AS "car_switching", d."car_types" AS "car_types", d."caution_laps_do_not_count" AS "caution_laps_do_not_count", d."complete" AS "complete", d."cross_license" AS "cross_license", d."distributed_matchmaking" AS "distributed_matchmaking", d."driver_change_rule" AS "driver_change_rule", d."driver_changes" AS "driver_changes", d."drops" AS "drops", d."enable_pitlane_collisions" AS "enable_pitlane_collisions", d."fixed_setup" AS "fixed_setup", d."green_white_checkered_limit" AS "green_white_checkered_limit", d."grid_by_class" AS "grid_by_class", d."hardcore_level" AS "hardcore_level", d."has_supersessions" AS "has_supersessions", d."ignore_license_for_practice" AS "ignore_license_for_practice", d."incident_limit" AS "incident_limit", d."incident_warn_mode" AS "incident_warn_mode", d."incident_warn_param1" AS "incident_warn_param1", d."incident_warn_param2" AS "incident_warn_param2", d."is_heat_racing" AS "is_heat_racing", d."license_group" AS "license_group", d."license_group_types" AS "license_group_types", d."lucky_dog" AS "lucky_dog", d."max_team_drivers" AS "max_team_drivers", d."max_weeks" AS "max_weeks", d."min_team_drivers" AS "min_team_drivers", d."multiclass" AS "multiclass", d."must_use_diff_tire_types_in_race" AS "must_use_diff_tire_types_in_race", d."next_race_session" AS "next_race_session", d."num_fast_tows" AS "num_fast_tows", d."num_opt_laps" AS "num_opt_laps", d."official" AS "official", d."op_duration" AS "op_duration", d."open_practice_session_type_id" AS "open_practice_session_type_id", d."qualifier_must_start_race" AS "qualifier_must_start_race", d."race_week" AS "race_week", d."race_week_to_make_divisions" AS "race_week_to_make_divisions", d."reg_user_count" AS "reg_user_count", d."region_competition" AS "region_competition", d."restrict_by_member" AS "restrict_by_member", d."restrict_to_car" AS "restrict_to_car", d."restrict_viewing" AS "restrict_viewing", d."schedule_description" AS "schedule_description", d."season_quarter" AS "season_quarter", d."season_short_name" AS "season_short_name", d."season_year" AS "season_year", d."send_to_open_practice" AS "send_to_open_practice", d."short_parade_lap" AS "short_parade_lap", d."start_date" AS "start_date", d."start_on_qual_tire" AS "start_on_qual_tire", d."start_zone" AS "start_zone", d."track_types" AS "track_types", d."unsport_conduct_rule_mode" AS "unsport_conduct_rule_mode", fetched_at FROM docs
),
loads AS (
    SELECT *, CAST(fetched_at AS DATE) AS load_day FROM rows
),
stamps AS (
    SELECT load_day, max(fetched_at) AS loaddate FROM loads GROUP BY load_day
),
firsts AS (
    SELECT *, min(load_day) OVER (PARTITION BY "season_id", "series_id", "season_name", "active", "allowed_season_members", "car_class_ids", "car_switching", "car_types", "caution_laps_do_not_count", "complete", "cross_license", "distributed_matchmaking", "driver_change_rule", "driver_changes", "drops", "enable_pitlane_collisions", "fixed_setup", "green_white_checkered_limit", "grid_by_class", "hardcore_level", "has_supersessions", "ignore_license_for_practice", "incident_limit", "incident_warn_mode", "incident_warn_param1", "incident_warn_param2", "is_heat_racing", "license_group", "license_group_types", "lucky_dog", "max_team_drivers", "max_weeks", "min_team_drivers", "multiclass", "must_use_diff_tire_types_in_race", "next_race_session", "num_fast_tows", "num_opt_laps", "official", "op_duration", "open_practice_session_type_id", "qualifier_must_start_race", "race_week", "race_week_to_make_divisions", "reg_user_count", "region_competition", "restrict_by_member", "restrict_to_car", "restrict_viewing", "schedule_description", "season_quarter", "season_short_name", "season_year", "send_to_open_practice", "short_parade_lap", "start_date", "start_on_qual_tire", "start_zone", "track_types", "unsport_conduct_rule_mode") AS first_day FROM loads
)
SELECT f."season_id", f."series_id", f."season_name", f."active", f."allowed_season_members", f."car_class_ids", f."car_switching", f."car_types", f."caution_laps_do_not_count", f."complete", f."cross_license", f."distributed_matchmaking", f."driver_change_rule", f."driver_changes", f."drops", f."enable_pitlane_collisions", f."fixed_setup", f."green_white_checkered_limit", f."grid_by_class", f."hardcore_level", f."has_supersessions", f."ignore_license_for_practice", f."incident_limit", f."incident_warn_mode", f."incident_warn_param1", f."incident_warn_param2", f."is_heat_racing", f."license_group", f."license_group_types", f."lucky_dog", f."max_team_drivers", f."max_weeks", f."min_team_drivers", f."multiclass", f."must_use_diff_tire_types_in_race", f."next_race_session", f."num_fast_tows", f."num_opt_laps", f."official", f."op_duration", f."open_practice_session_type_id", f."qualifier_must_start_race", f."race_week", f."race_week_to_make_divisions", f."reg_user_count", f."region_competition", f."restrict_by_member", f."restrict_to_car", f."restrict_viewing", f."schedule_description", f."season_quarter", f."season_short_name", f."season_year", f."send_to_open_practice", f."short_parade_lap", f."start_date", f."start_on_qual_tire", f."start_zone", f."track_types", f."unsport_conduct_rule_mode", s.loaddate
FROM firsts f JOIN stamps s ON f.load_day = s.load_day
WHERE f.load_day = f.first_day
