-- Versioned track catalog: each download day is one load applied in date order; a row is kept in the first load that
-- holds its content (repeats inside that load stay) and stamped with that load's latest fetch time.
WITH loads AS (
    SELECT *, CAST(fetched_at AS DATE) AS load_day FROM track_loads
),
stamps AS (
    SELECT load_day, max(fetched_at) AS loaddate FROM loads GROUP BY load_day
),
firsts AS (
    SELECT *, min(load_day) OVER (PARTITION BY "track_id", "track_name", "ai_enabled", "allow_pitlane_collisions", "allow_rolling_start", "allow_standing_start", "award_exempt", "category", "category_id", "closes", "config_name", "corners_per_lap", "created", "first_sale", "free_with_subscription", "fully_lit", "grid_stalls", "has_opt_path", "has_short_parade_lap", "has_start_zone", "has_svg_map", "is_dirt", "is_oval", "is_ps_purchasable", "lap_scoring", "latitude", "location", "longitude", "max_cars", "night_lighting", "nominal_lap_time", "number_pitstalls", "opens", "package_id", "pit_road_speed_limit", "price", "price_display", "priority", "purchasable", "qualify_laps", "rain_enabled", "restart_on_left", "retired", "search_filters", "site_url", "sku", "solo_laps", "start_on_left", "supports_grip_compound", "tech_track", "time_zone", "track_config_length", "track_dirpath", "track_types", "coordinates", "detail_copy", "detail_techspecs_copy", "detail_video", "folder", "gallery_images", "gallery_prefix", "large_image", "logo", "north", "num_svg_images", "small_image", "track_map", "track_map_layers", "banking") AS first_day FROM loads
)
SELECT f."track_id", f."track_name", f."ai_enabled", f."allow_pitlane_collisions", f."allow_rolling_start", f."allow_standing_start", f."award_exempt", f."category", f."category_id", f."closes", f."config_name", f."corners_per_lap", f."created", f."first_sale", f."free_with_subscription", f."fully_lit", f."grid_stalls", f."has_opt_path", f."has_short_parade_lap", f."has_start_zone", f."has_svg_map", f."is_dirt", f."is_oval", f."is_ps_purchasable", f."lap_scoring", f."latitude", f."location", f."longitude", f."max_cars", f."night_lighting", f."nominal_lap_time", f."number_pitstalls", f."opens", f."package_id", f."pit_road_speed_limit", f."price", f."price_display", f."priority", f."purchasable", f."qualify_laps", f."rain_enabled", f."restart_on_left", f."retired", f."search_filters", f."site_url", f."sku", f."solo_laps", f."start_on_left", f."supports_grip_compound", f."tech_track", f."time_zone", f."track_config_length", f."track_dirpath", f."track_types", f."coordinates", f."detail_copy", f."detail_techspecs_copy", f."detail_video", f."folder", f."gallery_images", f."gallery_prefix", f."large_image", f."logo", f."north", f."num_svg_images", f."small_image", f."track_map", f."track_map_layers", f."banking", s.loaddate
FROM firsts f JOIN stamps s ON f.load_day = s.load_day
WHERE f.load_day = f.first_day
