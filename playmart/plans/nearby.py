"""Artists near each other on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import stored

EARTH_KM = 6371.0

NEAREST_ARTISTS_SQL = """
WITH p AS (
  SELECT DISTINCT artist_id, radians(artist_latitude) AS lat, radians(artist_longitude) AS lon FROM song_records
  WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
),
d AS (
  SELECT a.artist_id, b.artist_id AS near_artist_id, min(2 * 6371 * asin(least(1, sqrt(
           sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))) AS distance_km
  FROM p a JOIN p b ON a.artist_id <> b.artist_id GROUP BY 1, 2
)
SELECT artist_id, CAST(row_number() OVER (PARTITION BY artist_id ORDER BY distance_km, near_artist_id) AS INTEGER)
         AS rank_no, near_artist_id, distance_km
FROM d QUALIFY rank_no <= 5
"""


def _cell(axis: str, side: float) -> Column:
    return F.floor(F.col(axis) / side).cast("long")


def _first(df: DataFrame, by: list[str], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group, cut down in every task before they are shuffled."""
    return (df.withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
              .where(F.col("_n") <= n).drop("_n"))


def _distance_km() -> Column:
    """Great-circle distance of (lat, lon) and (lat2, lon2), in radians."""
    half = (F.pow(F.sin((F.col("lat") - F.col("lat2")) / 2), 2)
            + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon") - F.col("lon2")) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def nearest_artists(records: DataFrame, k: int = 5) -> DataFrame:
    """Each artist's ``k`` nearest other artists, from any of their places to any of the others'.

    Places are points of a ball cut into cubes, so neither the date line nor the poles need care. A
    place looks for artists in the cubes around its own, which hold all that are nearer than a cube's
    side. Places that find too few look again with cubes four times as wide, so crowded towns are
    done before cubes are large. Of a place with many artists only the first by id are kept, as the
    others can be nobody's nearest.
    """
    lat, lon = F.col("artist_latitude"), F.col("artist_longitude")
    lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    at = (records.where(lat.between(-90, 90) & F.col("artist_longitude").between(-180, 180) & F.col("artist_id").isNotNull())
                 .select("artist_id", F.radians(lat).alias("lat"), F.radians(lon).alias("lon")).distinct())
    at = stored(at, "artist-places")
    ball = {"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}
    spots = stored(at.select("lat", "lon").distinct().withColumns(ball), "spots")
    artists = stored(_first(at, ["lat", "lon"], ["artist_id"], k + 1).withColumns(ball)
                     .select("artist_id", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z"), "artists")
    side = min(4.0, (4 * 3.1416 / max(1, spots.count())) ** 0.5 / 8)
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    found, searching = [], spots
    while True:
        cells = [_cell(a, side) for a in "xyz"]
        there = artists.select("artist_id", "lat2", "lon2", *[c.alias(f"c{a}") for a, c in zip("xyz", cells)])
        here = searching.select("lat", "lon", *[c.alias(f"c{a}") for a, c in zip("xyz", cells)])
        for a in "xyz":
            here = here.withColumn("step", F.explode(around)).withColumn(f"c{a}", F.col(f"c{a}") + F.col("step")).drop("step")
        pairs = here.join(there, ["cx", "cy", "cz"]).select("lat", "lon", "artist_id", _distance_km().alias("km"))
        # A chord of one side spans this arc. The widest cubes see the whole ball.
        whole = side >= 2
        if not whole:
            pairs = pairs.where(F.col("km") <= 2 * EARTH_KM * F.asin(F.lit(side / 2)) * (1 - 1e-9))
        near = _first(pairs.groupBy("lat", "lon", "artist_id").agg(F.min("km").alias("km")), ["lat", "lon"],
                      ["km", "artist_id"], k + 1)
        near = stored(near, "near-artists")
        done = near.groupBy("lat", "lon").count().where(F.col("count") > (0 if whole else k)).select("lat", "lon")
        found.append(near.join(done, ["lat", "lon"]))
        searching = stored(searching.join(done, ["lat", "lon"], "left_anti"), "spots")
        if whole or searching.isEmpty():
            break
        side *= 4
    near = found[0]
    for more in found[1:]:
        near = near.unionByName(more)
    pairs = (at.join(near.withColumnRenamed("artist_id", "near_artist_id"), ["lat", "lon"])
               .where("artist_id <> near_artist_id")
               .groupBy("artist_id", "near_artist_id").agg(F.min("km").alias("distance_km")))
    rank = F.row_number().over(Window.partitionBy("artist_id").orderBy("distance_km", "near_artist_id"))
    return (pairs.withColumn("rank_no", rank).where(F.col("rank_no") <= k)
                 .select("artist_id", "rank_no", "near_artist_id", "distance_km"))
