"""Scalar Column functions. All are built-in Spark expressions, so they stay in generated code."""

from seiscope.functions.events import (
    band,
    classify,
    depth_band,
    depth_band_order,
    extract_region,
    geo_point,
    severity,
)
from seiscope.functions.json import (
    json_double,
    json_int,
    json_is_number,
    json_present,
    json_string,
    json_time,
    json_type,
)
from seiscope.functions.numeric import exact_avg, round_half_away

__all__ = [
    "band",
    "classify",
    "depth_band",
    "depth_band_order",
    "exact_avg",
    "extract_region",
    "geo_point",
    "json_double",
    "json_int",
    "json_is_number",
    "json_present",
    "json_string",
    "json_time",
    "json_type",
    "round_half_away",
    "severity",
]
