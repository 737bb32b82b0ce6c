"""Position checks, region labels, map links and distances."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.calendar import NO, YES

NO_SIGNAL = "Sem sinal GPS"
UNMAPPED = "Região não mapeada"
MAPS_PREFIX = "https://www.google.com/maps?q="

# Mean Earth radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class Box:
    """A named latitude/longitude box, bounds included."""
    label: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The built-in region rule: one example box around the centre of Cotia.
DEFAULT_BOXES = (Box("Cotia - Centro", -23.525, -23.510, -46.205, -46.185),)


def gps_valid(lat: Column, lon: Column) -> Column:
    """'Sim' when both coordinates are present; no range check."""
    return F.when(lat.isNotNull() & lon.isNotNull(), F.lit(YES)).otherwise(F.lit(NO))


def has_position(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull()


def in_range(lat: Column, lon: Column) -> Column:
    """Both present and within |lat| <= 90, |lon| <= 180."""
    return has_position(lat, lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def region_label(lat: Column, lon: Column, boxes=DEFAULT_BOXES) -> Column:
    """First box containing the position wins; then 'Sem sinal GPS' when a
    coordinate is missing; else 'Região não mapeada'."""
    rule = None
    for box in boxes:
        inside = (lat.between(box.lat_min, box.lat_max)
                  & lon.between(box.lon_min, box.lon_max))
        rule = (F.when(inside, F.lit(box.label)) if rule is None
                else rule.when(inside, F.lit(box.label)))
    missing = lat.isNull() | lon.isNull()
    rule = F.when(missing, F.lit(NO_SIGNAL)) if rule is None else rule.when(missing, F.lit(NO_SIGNAL))
    return rule.otherwise(F.lit(UNMAPPED))


def maps_link(lat: Column, lon: Column) -> Column:
    """Map search link for the position; NULL when either coordinate is."""
    return F.concat(F.lit(MAPS_PREFIX), lat.cast("string"), F.lit(","), lon.cast("string"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere, for distance-bounded grids."""
    p, l_ = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l_), F.cos(p) * F.sin(l_), F.sin(p)


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere between points ``km`` apart."""
    return 2.0 * math.sin(km / (2.0 * EARTH_RADIUS_KM))
