"""Scalar column expressions."""

from paddock.functions.scalars import (
    decode_json, default_rating, encode_json, field, file_stem, format_bound, hour_of,
    load_timestamp, parse_bound, parse_utc_iso, parse_window_label, rating_bucket,
    schedule_key, shift_hours, source_name, whole_hours, window_label, without,
)
