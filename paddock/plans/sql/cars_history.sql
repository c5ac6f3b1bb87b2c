-- Versioned car catalog: each download day is one load applied in date order; a row is kept in the first load that
-- holds its content (repeats inside that load stay) and stamped with that load's latest fetch time.
WITH loads AS (
    SELECT *, CAST(fetched_at AS DATE) AS load_day FROM car_loads
),
stamps AS (
    SELECT load_day, max(fetched_at) AS loaddate FROM loads GROUP BY load_day
),
firsts AS (
    SELECT *, min(load_day) OVER (PARTITION BY "car_id", "car_name", "car_name_abbreviated", "ai_enabled", "allow_number_colors", "allow_number_font", "allow_sponsor1", "allow_sponsor2", "allow_wheel_color", "award_exempt", "car_dirpath", "car_types", "car_weight", "categories", "created", "first_sale", "forum_url", "free_with_subscription", "has_headlights", "has_multiple_dry_tire_types", "has_rain_capable_tire_types", "hp", "is_ps_purchasable", "max_power_adjust_pct", "max_weight_penalty_kg", "min_power_adjust_pct", "package_id", "patterns", "price", "price_display", "rain_enabled", "retired", "search_filters", "sku", "car_rules", "detail_copy", "detail_screen_shot_images", "detail_techspecs_copy", "folder", "gallery_images", "gallery_prefix", "group_image", "group_name", "large_image", "logo", "small_image", "sponsor_logo", "template_path", "car_make", "car_model", "site_url") AS first_day FROM loads
)
SELECT f."car_id", f."car_name", f."car_name_abbreviated", f."ai_enabled", f."allow_number_colors", f."allow_number_font", f."allow_sponsor1", f."allow_sponsor2", f."allow_wheel_color", f."award_exempt", f."car_dirpath", f."car_types", f."car_weight", f."categories", f."created", f."first_sale", f."forum_url", f."free_with_subscription", f."has_headlights", f."has_multiple_dry_tire_types", f."has_rain_capable_tire_types", f."hp", f."is_ps_purchasable", f."max_power_adjust_pct", f."max_weight_penalty_kg", f."min_power_adjust_pct", f."package_id", f."patterns", f."price", f."price_display", f."rain_enabled", f."retired", f."search_filters", f."sku", f."car_rules", f."detail_copy", f."detail_screen_shot_images", f."detail_techspecs_copy", f."folder", f."gallery_images", f."gallery_prefix", f."group_image", f."group_name", f."large_image", f."logo", f."small_image", f."sponsor_logo", f."template_path", f."car_make", f."car_model", f."site_url", s.loaddate
FROM firsts f JOIN stamps s ON f.load_day = s.load_day
WHERE f.load_day = f.first_day
