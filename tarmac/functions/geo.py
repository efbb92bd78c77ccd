"""Great-circle distance and nearest-airport matching.

Matching a large table of positions to a few hundred airports must not
compare every position with every airport, nor shuffle the positions. The
airports are laid on a grid of one-degree cells: every cell that an airport's
search radius can reach lists that airport as a candidate. The cell table is
small (a fixed list of airports times a few cells), its row count is checked
before it is broadcast, and each position picks up its own cell's candidate
list in a map-side join. The exact distance is then computed over that short
list with higher-order functions, so each position stays one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Grid cell size in degrees; the search radii used here are far smaller.
CELL_DEG = 1.0
# Largest candidate table that is broadcast; above it the join shuffles.
BROADCAST_ROW_LIMIT = 1_000_000


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(c: Column) -> Column:
    return F.floor(c.cast("double") / CELL_DEG).cast("int")


def _lon_cell(c: Column) -> Column:
    """Longitude cell, wrapped so cells on both sides of the date line meet."""
    return F.pmod(c, F.lit(int(round(360 / CELL_DEG))))


def airport_candidates(airports: DataFrame, radius_km: float) -> DataFrame:
    """One row per grid cell with the airports whose radius reaches into it.

    Columns: ``_lat_cell``, ``_lon_cell``, ``_cands`` (array of code, lat, lon).
    """
    dlat = radius_km / 110.0 + 0.01
    # Longitude degrees shrink toward the poles; widen the span accordingly.
    dlon = F.least(F.lit(180.0), F.lit(dlat) / F.greatest(F.cos(F.radians(F.col("lat"))), F.lit(0.01)))
    a = airports.select(F.col("airport_code").alias("code"), F.col("latitude").alias("lat"),
                        F.col("longitude").alias("lon"))
    a = a.withColumn("_lat_cell", F.explode(F.sequence(_cell(F.col("lat") - dlat), _cell(F.col("lat") + dlat))))
    a = a.withColumn("_lon_cell", F.explode(F.transform(
        F.sequence(_cell(F.col("lon") - dlon), _cell(F.col("lon") + dlon)), _lon_cell)))
    return (a.groupBy("_lat_cell", "_lon_cell")
             .agg(F.array_distinct(F.collect_list(F.struct("code", "lat", "lon"))).alias("_cands")))


def _attach_candidates(points: DataFrame, airports: DataFrame, lat: str, lon: str,
                       radius_km: float) -> DataFrame:
    cands = airport_candidates(airports, radius_km)
    if cands.count() <= BROADCAST_ROW_LIMIT:
        cands = F.broadcast(cands)
    p = points.withColumn("_lat_cell", _cell(F.col(lat))).withColumn("_lon_cell", _lon_cell(_cell(F.col(lon))))
    return p.join(cands, ["_lat_cell", "_lon_cell"], "left").drop("_lat_cell", "_lon_cell")


def _within(lat: str, lon: str, radius_km: float) -> Column:
    """Candidates within the radius as (distance_km, airport_code) structs."""
    dists = F.transform(F.col("_cands"), lambda a: F.struct(
        haversine_km(F.col(lat).cast("double"), F.col(lon).cast("double"), a["lat"], a["lon"]).alias("distance_km"),
        a["code"].alias("airport_code")))
    return F.filter(dists, lambda s: s["distance_km"] <= F.lit(radius_km))


def with_nearest_airport(points: DataFrame, airports: DataFrame, lat: str, lon: str,
                         radius_km: float) -> DataFrame:
    """Add ``airport_code`` and ``distance_km`` of the nearest airport within the radius.

    Ties in distance go to the smaller code. Points without a coordinate or
    without an airport in range get NULLs. Every input row is kept once.
    """
    p = _attach_candidates(points, airports, lat, lon, radius_km)
    best = F.array_min(_within(lat, lon, radius_km))
    return (p.withColumn("_best", best)
             .withColumn("airport_code", F.col("_best.airport_code"))
             .withColumn("distance_km", F.col("_best.distance_km"))
             .drop("_best", "_cands"))


def airports_within(points: DataFrame, airports: DataFrame, lat: str, lon: str,
                    radius_km: float) -> DataFrame:
    """One row per (point, airport) pair closer than ``radius_km``.

    Adds ``airport_code`` and ``distance_km``; points near no airport vanish.
    """
    p = _attach_candidates(points, airports, lat, lon, radius_km)
    return (p.withColumn("_m", F.explode(_within(lat, lon, radius_km)))
             .withColumn("airport_code", F.col("_m.airport_code"))
             .withColumn("distance_km", F.col("_m.distance_km"))
             .drop("_m", "_cands"))
