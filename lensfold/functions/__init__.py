"""Scalar column expressions used across the jobs."""

from lensfold.functions.images import image_probe, with_image_probe, with_image_probe_sql
from lensfold.functions.names import (
    image_number,
    landing_version,
    normalized_name,
    replace_first,
    serving_folder_for,
    serving_version,
    strip_trailing_slashes,
    top_folder,
)
from lensfold.functions.sizes import human_size
from lensfold.functions.times import (
    instant,
    local_time_text,
    seconds_between,
    utc_date,
    utc_floor,
    utc_month,
    wall_clock,
)

__all__ = [
    "human_size", "image_number", "instant", "image_probe", "with_image_probe", "with_image_probe_sql", "landing_version", "local_time_text",
    "normalized_name", "replace_first", "seconds_between", "serving_folder_for",
    "serving_version", "strip_trailing_slashes", "top_folder", "utc_date", "utc_floor",
    "utc_month", "wall_clock",
]
