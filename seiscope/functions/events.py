"""Event-domain derivations: severity class, map point, region name, depth band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity classes: lower magnitude bound and label, checked from the top.
SEVERITY_CLASSES = [(7.0, "major"), (5.0, "moderate"), (3.0, "light")]
SEVERITY_FLOOR = "minor"

# Depth bands in km: upper bound (exclusive) and label; the last band is open.
DEPTH_BANDS = [(10.0, "0-10 km"), (50.0, "10-50 km"), (100.0, "50-100 km"), (300.0, "100-300 km")]
DEPTH_BAND_LAST = "300+ km"

UNKNOWN_REGION = "Region inconnue"
REGION_SEPARATOR = " of "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(value: str | Column, thresholds: list[tuple[float, str]], floor: str) -> Column:
    """Label of the first ``(lower bound, label)`` whose bound the value reaches, checked in the
    given (descending) order; ``floor`` below all of them; null for a null value."""
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for bound, label in thresholds:
        expr = expr.when(v >= bound, F.lit(label))
    return expr.otherwise(F.lit(floor))


def band(value: str | Column, edges: list[tuple[float, str]], last: str) -> tuple[Column, Column]:
    """Label and ordinal of the first ``(upper bound, label)`` the value is below, checked in
    ascending order; ``last`` (ordinal ``len(edges)``) above all; nulls stay null."""
    v = _col(value)
    label = F.when(v.isNull(), F.lit(None).cast("string"))
    order = F.when(v.isNull(), F.lit(None).cast("int"))
    for i, (upper, name) in enumerate(edges):
        label = label.when(v < upper, F.lit(name))
        order = order.when(v < upper, F.lit(i))
    return label.otherwise(F.lit(last)), order.otherwise(F.lit(len(edges)))


def severity(magnitude: str | Column) -> Column:
    """Severity class of a magnitude; null when the magnitude is null."""
    return classify(magnitude, SEVERITY_CLASSES, SEVERITY_FLOOR)


def geo_point(lat: str | Column, lon: str | Column) -> Column:
    """``struct(lat, lon)`` when both parts are present (0 counts as present), else null."""
    la, lo = _col(lat), _col(lon)
    point = F.struct(la.cast("double").alias("lat"), lo.cast("double").alias("lon"))
    return F.when(la.isNotNull() & lo.isNotNull(), point)


def extract_region(place: str | Column) -> Column:
    """Region of a place text: what follows the last " of ", trimmed of U+0020 only.

    Text without the separator is returned unchanged (including ""); null gives
    the unknown-region label. Case and Unicode form are left as they are.
    """
    p = _col(place)
    after_last = F.substring_index(p, REGION_SEPARATOR, -1)
    trimmed = F.btrim(after_last, F.lit(" "))
    return (
        F.when(p.isNull(), F.lit(UNKNOWN_REGION))
        .when(F.instr(p, REGION_SEPARATOR) > 0, trimmed)
        .otherwise(p)
    )


def depth_band(depth: str | Column) -> Column:
    """Depth band label; negative depths fall in the first band, null stays null."""
    return band(depth, DEPTH_BANDS, DEPTH_BAND_LAST)[0]


def depth_band_order(depth: str | Column) -> Column:
    """Ordinal of :func:`depth_band`, 0 for the shallowest."""
    return band(depth, DEPTH_BANDS, DEPTH_BAND_LAST)[1]
