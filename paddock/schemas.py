"""Declared schemas of every closed entity.

Column names and types are those of the staging, history and snapshot
tables; they are fixed so that every load binds by name and compares like
with like (an unchanged row must look unchanged after a reload).
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import types as T

# Result key: one entrant in one phase of one event.
RESULT_KEY = ("subsession_id", "simsession_number", "simsession_type", "cust_id")

# Staged result row: the 62 columns of the result staging table, in order.
STAGED_RESULT_DDL = """
subsession_id bigint, simsession_number bigint, simsession_name string, simsession_type bigint,
simsession_type_name string, cust_id bigint, display_name string, club_id bigint, club_name string,
club_shortname string, country_code string, friend boolean, ai boolean, car_id bigint, car_name string,
car_class_id bigint, car_class_name string, car_class_short_name string, position bigint,
finish_position bigint, finish_position_in_class bigint, starting_position bigint,
starting_position_in_class bigint, laps_complete bigint, laps_lead bigint, opt_laps_complete bigint,
incidents bigint, `interval` bigint, class_interval bigint, reason_out string, reason_out_id bigint,
weight_penalty_kg bigint, average_lap bigint, best_lap_num bigint, best_lap_time bigint,
best_nlaps_num bigint, best_nlaps_time bigint, qual_lap_time bigint, best_qual_lap_num bigint,
best_qual_lap_time bigint, best_qual_lap_at timestamp, champ_points bigint, aggregate_champ_points bigint,
club_points bigint, league_points bigint, league_agg_points bigint, drop_race boolean, multiplier bigint,
oldi_rating bigint, newi_rating bigint, old_ttrating bigint, new_ttrating bigint, old_license_level bigint,
new_license_level bigint, old_sub_level bigint, new_sub_level bigint, old_cpi double, new_cpi double,
license_change_oval bigint, license_change_road bigint, watched boolean, max_pct_fuel_fill bigint
"""

# DDL is parsed by Spark, so the types are built on first use, once a session exists.
@cache
def staged_result() -> T.StructType:
    return T.StructType.fromDDL(STAGED_RESULT_DDL)


STAGED_RESULT_COLUMNS = (
    "subsession_id", "simsession_number", "simsession_name", "simsession_type", "simsession_type_name",
    "cust_id", "display_name", "club_id", "club_name", "club_shortname", "country_code", "friend", "ai",
    "car_id", "car_name", "car_class_id", "car_class_name", "car_class_short_name", "position",
    "finish_position", "finish_position_in_class", "starting_position", "starting_position_in_class",
    "laps_complete", "laps_lead", "opt_laps_complete", "incidents", "interval", "class_interval",
    "reason_out", "reason_out_id", "weight_penalty_kg", "average_lap", "best_lap_num", "best_lap_time",
    "best_nlaps_num", "best_nlaps_time", "qual_lap_time", "best_qual_lap_num", "best_qual_lap_time",
    "best_qual_lap_at", "champ_points", "aggregate_champ_points", "club_points", "league_points",
    "league_agg_points", "drop_race", "multiplier", "oldi_rating", "newi_rating", "old_ttrating",
    "new_ttrating", "old_license_level", "new_license_level", "old_sub_level", "new_sub_level", "old_cpi",
    "new_cpi", "license_change_oval", "license_change_road", "watched", "max_pct_fuel_fill",
)

# Phase fields that precede the entrant fields in a staged row.
PHASE_COLUMNS = ("simsession_number", "simsession_name", "simsession_type", "simsession_type_name")

# Entrant fields of a landed document: the staged columns from cust_id on,
# plus the division fields that staging drops.  The lap timestamp arrives as
# ISO text with milliseconds and is converted when conformed.
ENTRANT_COLUMNS = STAGED_RESULT_COLUMNS[STAGED_RESULT_COLUMNS.index("cust_id"):]


@cache
def entrant() -> T.StructType:
    fields = []
    for f in staged_result().fields[STAGED_RESULT_COLUMNS.index("cust_id"):]:
        dtype = T.StringType() if f.name == "best_qual_lap_at" else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    fields.append(T.StructField("division", T.LongType(), True))
    fields.append(T.StructField("division_name", T.StringType(), True))
    return T.StructType(fields)


@cache
def phase() -> T.StructType:
    return T.StructType([
        T.StructField("simsession_number", T.LongType()),
        T.StructField("simsession_type", T.LongType()),
        T.StructField("simsession_type_name", T.StringType()),
        T.StructField("simsession_subtype", T.LongType()),
        T.StructField("simsession_name", T.StringType()),
        T.StructField("results", T.ArrayType(entrant())),
    ])

# Header fields of a landed result document (everything but the phases).
RESULT_HEADER_DDL = """
subsession_id bigint, session_id bigint, series_id bigint, series_name string, season_id bigint,
season_year bigint, season_quarter bigint, race_week_num bigint, license_category_id bigint,
license_category string, start_time string, end_time string, official_session boolean,
num_drivers bigint, event_type bigint, event_type_name string,
track struct<track_id:bigint, track_name:string, config_name:string>
"""


@cache
def result_header() -> T.StructType:
    return T.StructType.fromDDL(RESULT_HEADER_DDL)


@cache
def result_document() -> T.StructType:
    """A landed result document, as parsed per array element."""
    return T.StructType(list(result_header().fields) + [T.StructField("session_results", T.ArrayType(phase()))])

# Snapshot (current results) types: every column non-null after defaults.
SNAPSHOT_SMALLINT_FLAGS = ("friend", "ai", "drop_race", "watched")
SNAPSHOT_DOUBLES = (
    "interval", "class_interval", "weight_penalty_kg", "average_lap", "best_lap_time",
    "best_nlaps_time", "qual_lap_time", "best_qual_lap_time", "champ_points",
    "aggregate_champ_points", "club_points", "league_points", "league_agg_points",
    "multiplier", "max_pct_fuel_fill",
)
SNAPSHOT_WRAPPED_SMALLINTS = ("license_change_oval", "license_change_road")

# Session dimension derived from landed search hits.
SESSIONS_DDL = """
subsession_id bigint, license_category string, license_category_id int, start_time timestamp,
end_time timestamp, season_year int, season_quarter int, series_id bigint, season_id bigint,
num_drivers bigint
"""


@cache
def sessions() -> T.StructType:
    return T.StructType.fromDDL(SESSIONS_DDL)

# Car catalog: 51 columns.
CAR_DDL = """
car_id bigint, car_name string, car_name_abbreviated string, ai_enabled boolean,
allow_number_colors boolean, allow_number_font boolean, allow_sponsor1 boolean, allow_sponsor2 boolean,
allow_wheel_color boolean, award_exempt boolean, car_dirpath string,
car_types array<struct<car_type:string>>, car_weight bigint, categories array<string>, created string,
first_sale string, forum_url string, free_with_subscription boolean, has_headlights boolean,
has_multiple_dry_tire_types boolean, has_rain_capable_tire_types boolean, hp bigint,
is_ps_purchasable boolean, max_power_adjust_pct bigint, max_weight_penalty_kg bigint,
min_power_adjust_pct bigint, package_id bigint, patterns bigint, price double, price_display string,
rain_enabled boolean, retired boolean, search_filters string, sku bigint,
car_rules array<struct<rule_category:string, text:string>>, detail_copy string,
detail_screen_shot_images string, detail_techspecs_copy string, folder string, gallery_images string,
gallery_prefix string, group_image string, group_name string, large_image string, logo string,
small_image string, sponsor_logo string, template_path string, car_make string, car_model string,
site_url string
"""


@cache
def car() -> T.StructType:
    return T.StructType.fromDDL(CAR_DDL)

# Track catalog: 69 columns.
TRACK_DDL = """
track_id bigint, track_name string, ai_enabled boolean, allow_pitlane_collisions boolean,
allow_rolling_start boolean, allow_standing_start boolean, award_exempt boolean, category string,
category_id bigint, closes date, config_name string, corners_per_lap bigint, created string,
first_sale string, free_with_subscription boolean, fully_lit boolean, grid_stalls bigint,
has_opt_path boolean, has_short_parade_lap boolean, has_start_zone boolean, has_svg_map boolean,
is_dirt boolean, is_oval boolean, is_ps_purchasable boolean, lap_scoring bigint, latitude double,
location string, longitude double, max_cars bigint, night_lighting boolean, nominal_lap_time double,
number_pitstalls bigint, opens date, package_id bigint, pit_road_speed_limit bigint, price double,
price_display string, priority bigint, purchasable boolean, qualify_laps bigint, rain_enabled boolean,
restart_on_left boolean, retired boolean, search_filters string, site_url string, sku bigint,
solo_laps bigint, start_on_left boolean, supports_grip_compound boolean, tech_track boolean,
time_zone string, track_config_length double, track_dirpath string,
track_types array<struct<track_type:string>>, coordinates string, detail_copy string,
detail_techspecs_copy string, detail_video string, folder string, gallery_images string,
gallery_prefix string, large_image string, logo string, north string, num_svg_images bigint,
small_image string, track_map string, track_map_layers struct<active:string, background:string,
inactive:string, pitroad:string, `start-finish`:string, turns:string>, banking string
"""


@cache
def track() -> T.StructType:
    return T.StructType.fromDDL(TRACK_DDL)

# Season header: 60 columns.
SEASON_DDL = """
season_id bigint, series_id bigint, season_name string, active boolean, allowed_season_members string,
car_class_ids array<bigint>, car_switching boolean, car_types array<struct<car_type:string>>,
caution_laps_do_not_count boolean, complete boolean, cross_license boolean, distributed_matchmaking boolean,
driver_change_rule bigint, driver_changes boolean, drops bigint, enable_pitlane_collisions boolean,
fixed_setup boolean, green_white_checkered_limit bigint, grid_by_class boolean, hardcore_level bigint,
has_supersessions boolean, ignore_license_for_practice boolean, incident_limit bigint,
incident_warn_mode bigint, incident_warn_param1 bigint, incident_warn_param2 bigint, is_heat_racing boolean,
license_group bigint, license_group_types array<struct<license_group_type:bigint>>, lucky_dog boolean,
max_team_drivers bigint, max_weeks bigint, min_team_drivers bigint, multiclass boolean,
must_use_diff_tire_types_in_race boolean, next_race_session string, num_fast_tows bigint,
num_opt_laps bigint, official boolean, op_duration bigint, open_practice_session_type_id bigint,
qualifier_must_start_race boolean, race_week bigint, race_week_to_make_divisions bigint,
reg_user_count bigint, region_competition boolean, restrict_by_member boolean, restrict_to_car boolean,
restrict_viewing boolean, schedule_description string, season_quarter bigint, season_short_name string,
season_year bigint, send_to_open_practice boolean, short_parade_lap boolean, start_date string,
start_on_qual_tire boolean, start_zone boolean, track_types array<struct<track_type:string>>,
unsport_conduct_rule_mode bigint
"""


@cache
def season() -> T.StructType:
    return T.StructType.fromDDL(SEASON_DDL)

# Weekly schedule: 29 columns, the first being the stable schedule key.
SCHEDULE_DDL = """
key_series_season_schedule bigint, season_id bigint, race_week_num bigint, car_restrictions array<string>,
category string, category_id bigint, enable_pitlane_collisions boolean, full_course_cautions boolean,
practice_length bigint, qual_attached boolean, qualify_laps bigint, qualify_length bigint,
race_lap_limit bigint, race_time_descriptors array<struct<repeating:boolean, session_minutes:bigint,
session_times:array<string>, super_session:boolean>>, race_time_limit string,
race_week_cars array<struct<car_id:bigint, car_name:string, car_name_abbreviated:string>>,
restart_type string, schedule_name string, season_name string, series_id bigint, series_name string,
short_parade_lap boolean, special_event_type string, start_date date, start_type string, start_zone boolean,
track struct<category:string, category_id:bigint, track_id:bigint, track_name:string>,
track_state struct<leave_marbles:boolean>, warmup_length bigint
"""


@cache
def schedule() -> T.StructType:
    return T.StructType.fromDDL(SCHEDULE_DDL)

# Weather object of a weekly schedule, with its optional children.
WEATHER_DDL = """
type bigint, temp_units bigint, temp_value bigint, rel_humidity bigint, fog bigint, wind_dir bigint,
version bigint, allow_fog boolean, precip_option bigint,
weather_summary struct<max_precip_rate:double, precip_chance:bigint, summary_text:string>,
forecast_options struct<forecast_type:bigint, precipitation:bigint, skies:bigint, temperature:bigint,
weather_seed:bigint>,
weather_url string
"""


@cache
def weather() -> T.StructType:
    return T.StructType.fromDDL(WEATHER_DDL)
WEATHER_FIELDS = ("type", "temp_units", "temp_value", "rel_humidity", "fog", "wind_dir", "version",
                  "allow_fog", "precip_option")
WEATHER_SUMMARY_FIELDS = ("max_precip_rate", "precip_chance", "summary_text")
FORECAST_OPTION_FIELDS = ("forecast_type", "precipitation", "skies", "temperature", "weather_seed")


@cache
def schedule_document() -> T.StructType:
    """Schedule element as landed: the schedule fields without the key, plus weather.

    ``start_date`` stays text here and is read as a date when conformed.
    """
    fields = []
    for f in schedule().fields[1:]:
        dtype = T.StringType() if f.name == "start_date" else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    fields.append(T.StructField("weather", weather(), True))
    return T.StructType(fields)


@cache
def season_document() -> T.StructType:
    """A landed season document: header fields plus the weekly schedules."""
    return T.StructType(list(season().fields) + [T.StructField("schedules", T.ArrayType(schedule_document()))])

# One forecast point of a forecast response body.
FORECAST_POINT_DDL = """
time_offset bigint, timestamp string, is_sun_up boolean, affects_session boolean, air_temp bigint,
pressure bigint, wind_speed bigint, wind_dir bigint, precip_chance bigint, precip_amount bigint,
allow_precip boolean, cloud_cover bigint, rel_humidity bigint
"""


@cache
def forecast_point() -> T.StructType:
    return T.StructType.fromDDL(FORECAST_POINT_DDL)

# License categories by id, as the rating columns of the driver dimension name them.
LICENSE_CATEGORIES = (
    (1, "oval"),
    (2, "road"),
    (3, "dirt_oval"),
    (4, "dirt_road"),
    (5, "sports_car"),
    (6, "formula_car"),
)

# Rating shown for a category in which a driver has never been rated.
DEFAULT_RATING = 1350


@cache
def history_schema() -> T.StructType:
    """A result history row: the staged columns, then the load stamp."""
    return T.StructType(list(staged_result().fields) + [T.StructField("loaddate", T.TimestampType(), True)])


# Responses of the session API: a search hit, a lap of an entrant, an event of a session.
SEARCH_HIT_DDL = """
subsession_id bigint, session_id bigint, series_id bigint, series_name string, season_id bigint,
season_year bigint, season_quarter bigint, race_week_num bigint, event_type bigint, event_type_name string,
license_category_id bigint, license_category string, official_session boolean, start_time string,
end_time string, num_drivers bigint, event_strength_of_field bigint,
track struct<track_id: bigint, track_name: string, config_name: string>, winner_name string
"""
LAP_ENTRY_DDL = """
group_id bigint, cust_id bigint, display_name string, lap_number bigint, flags bigint, incident boolean,
session_time bigint, lap_time bigint, lap_position bigint, interval bigint, interval_units string,
car_number string, personal_best_lap boolean, fastest_lap boolean, lap_events array<string>
"""
EVENT_ENTRY_DDL = """
subsession_id bigint, simsession_number bigint, session_time bigint, event_seq bigint, event_code bigint,
group_id bigint, cust_id bigint, display_name string, lap_number bigint, description string, message string
"""


def search_hit() -> T.StructType:
    return T.StructType.fromDDL(SEARCH_HIT_DDL)


def lap_entry() -> T.StructType:
    return T.StructType.fromDDL(LAP_ENTRY_DDL)


def event_entry() -> T.StructType:
    return T.StructType.fromDDL(EVENT_ENTRY_DDL)
