"""Location-ping jobs over ``cell_pings`` (subscriber positions given as text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dates, geohash
from tessera.session import read_table


def cell_pings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "cell_pings")


def ping_geohash(spark: SparkSession, sf_dir: str, precision: int = 10) -> DataFrame:
    """Each ping with its 10-character geohash; bad coordinates give NULL."""
    tagged = geohash.with_geohash(cell_pings(spark, sf_dir).select("ping_id", "lat", "lon"), "lat", "lon",
                                  "geohash", precision)
    return tagged.select("ping_id", "geohash")


def ping_density(spark: SparkSession, sf_dir: str, precision: int = 5) -> DataFrame:
    """Pings and distinct subscribers per 5-character geohash cell and UTC day."""
    pings = cell_pings(spark, sf_dir).select("lat", "lon", "ts", "subscriber")
    tagged = geohash.with_geohash(pings, "lat", "lon", "cell", precision)
    return (tagged.where(F.col("cell_valid"))
            .groupBy("cell", dates.utc_date(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"), F.countDistinct("subscriber").alias("subscribers")))


# Reference SQL (DuckDB dialect) over a view named cell_pings: the same grid arithmetic.
def geohash_sql(lat: str, lon: str, chars: int) -> str:
    y = f"(CAST(floor({lat} / 180.0 * 33554432) AS BIGINT) + 16777216)"
    x = f"(CAST(floor({lon} / 360.0 * 33554432) AS BIGINT) + 16777216)"
    parts = []
    for c in range(chars):
        terms = []
        for j in range(5):
            k = 5 * c + j
            src = x if k % 2 == 0 else y
            terms.append(f"((({src} >> {24 - k // 2}) & 1) << {4 - j})")
        parts.append(f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(({' | '.join(terms)}) AS INTEGER) + 1, 1)")
    return " || ".join(parts)


PARSED_PINGS_SQL = r"""
WITH p AS (
  SELECT ping_id, subscriber, ts,
    CASE WHEN regexp_full_match(trim(lat, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(lat, E' \t\n\r\f\v') AS DOUBLE) END AS la,
    CASE WHEN regexp_full_match(trim(lon, E' \t\n\r\f\v'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(lon, E' \t\n\r\f\v') AS DOUBLE) END AS lo
  FROM cell_pings),
g AS (SELECT *, la >= -90 AND la < 90 AND lo >= -180 AND lo < 180 AS ok FROM p)
"""

PING_GEOHASH_SQL = PARSED_PINGS_SQL + f"""
SELECT ping_id, CASE WHEN ok THEN {geohash_sql('la', 'lo', 10)} END AS geohash FROM g"""
PING_DENSITY_SQL = PARSED_PINGS_SQL + f"""
SELECT {geohash_sql('la', 'lo', 5)} AS cell, CAST(timezone('UTC', ts) AS DATE) AS day,
       COUNT(*) AS pings, COUNT(DISTINCT subscriber) AS subscribers
FROM g WHERE ok GROUP BY 1, 2"""
