-- Car rows of the newest download day equal (nulls equal, nested values whole) to no row of an earlier day.
WITH loads AS (
    SELECT *, CAST(fetched_at AS DATE) AS load_day FROM car_loads
),
stage AS (
    SELECT * EXCLUDE (fetched_at, load_day) FROM loads WHERE load_day = (SELECT max(load_day) FROM loads)
),
history AS (
    SELECT * EXCLUDE (fetched_at, load_day) FROM loads WHERE load_day < (SELECT max(load_day) FROM loads)
)
SELECT * FROM stage s
WHERE NOT EXISTS (
    SELECT 1 FROM history h
    WHERE s."car_id" IS NOT DISTINCT FROM h."car_id"
      AND s."car_name" IS NOT DISTINCT FROM h."car_name"
      AND s."car_name_abbreviated" IS NOT DISTINCT FROM h."car_name_abbreviated"
      AND s."ai_enabled" IS NOT DISTINCT FROM h."ai_enabled"
      AND s."allow_number_colors" IS NOT DISTINCT FROM h."allow_number_colors"
      AND s."allow_number_font" IS NOT DISTINCT FROM h."allow_number_font"
      AND s."allow_sponsor1" IS NOT DISTINCT FROM h."allow_sponsor1"
      AND s."allow_sponsor2" IS NOT DISTINCT FROM h."allow_sponsor2"
      AND s."allow_wheel_color" IS NOT DISTINCT FROM h."allow_wheel_color"
      AND s."award_exempt" IS NOT DISTINCT FROM h."award_exempt"
      AND s."car_dirpath" IS NOT DISTINCT FROM h."car_dirpath"
      AND s."car_types" IS NOT DISTINCT FROM h."car_types"
      AND s."car_weight" IS NOT DISTINCT FROM h."car_weight"
      AND s."categories" IS NOT DISTINCT FROM h."categories"
      AND s."created" IS NOT DISTINCT FROM h."created"
      AND s."first_sale" IS NOT DISTINCT FROM h."first_sale"
      AND s."forum_url" IS NOT DISTINCT FROM h."forum_url"
      AND s."free_with_subscription" IS NOT DISTINCT FROM h."free_with_subscription"
      AND s."has_headlights" IS NOT DISTINCT FROM h."has_headlights"
      AND s."has_multiple_dry_tire_types" IS NOT DISTINCT FROM h."has_multiple_dry_tire_types"
      AND s."has_rain_capable_tire_types" IS NOT DISTINCT FROM h."has_rain_capable_tire_types"
      AND s."hp" IS NOT DISTINCT FROM h."hp"
      AND s."is_ps_purchasable" IS NOT DISTINCT FROM h."is_ps_purchasable"
      AND s."max_power_adjust_pct" IS NOT DISTINCT FROM h."max_power_adjust_pct"
      AND s."max_weight_penalty_kg" IS NOT DISTINCT FROM h."max_weight_penalty_kg"
      AND s."min_power_adjust_pct" IS NOT DISTINCT FROM h."min_power_adjust_pct"
      AND s."package_id" IS NOT DISTINCT FROM h."package_id"
      AND s."patterns" IS NOT DISTINCT FROM h."patterns"
      AND s."price" IS NOT DISTINCT FROM h."price"
      AND s."price_display" IS NOT DISTINCT FROM h."price_display"
      AND s."rain_enabled" IS NOT DISTINCT FROM h."rain_enabled"
      AND s."retired" IS NOT DISTINCT FROM h."retired"
      AND s."search_filters" IS NOT DISTINCT FROM h."search_filters"
      AND s."sku" IS NOT DISTINCT FROM h."sku"
      AND s."car_rules" IS NOT DISTINCT FROM h."car_rules"
      AND s."detail_copy" IS NOT DISTINCT FROM h."detail_copy"
      AND s."detail_screen_shot_images" IS NOT DISTINCT FROM h."detail_screen_shot_images"
      AND s."detail_techspecs_copy" IS NOT DISTINCT FROM h."detail_techspecs_copy"
      AND s."folder" IS NOT DISTINCT FROM h."folder"
      AND s."gallery_images" IS NOT DISTINCT FROM h."gallery_images"
      AND s."gallery_prefix" IS NOT DISTINCT FROM h."gallery_prefix"
      AND s."group_image" IS NOT DISTINCT FROM h."group_image"
      AND s."group_name" IS NOT DISTINCT FROM h."group_name"
      AND s."large_image" IS NOT DISTINCT FROM h."large_image"
      AND s."logo" IS NOT DISTINCT FROM h."logo"
      AND s."small_image" IS NOT DISTINCT FROM h."small_image"
      AND s."sponsor_logo" IS NOT DISTINCT FROM h."sponsor_logo"
      AND s."template_path" IS NOT DISTINCT FROM h."template_path"
      AND s."car_make" IS NOT DISTINCT FROM h."car_make"
      AND s."car_model" IS NOT DISTINCT FROM h."car_model"
      AND s."site_url" IS NOT DISTINCT FROM h."site_url"
)
