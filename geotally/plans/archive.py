"""Batch queries over the typed trip archive (``trips``) and the zone table.

Every function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected except the few named zone rings.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.feeds import filter_taxi_types
from geotally.operators.geofence import (OFFICE_ZONES, NamedZone, flag_name, inside_any, join_zones,
                                         matched_zone_names, named_zones, with_zone_flags,
                                         with_zones_at, zone_labels, zone_names)
from geotally.operators.layouts import KNOWN_TYPES
from geotally.operators.spikes import INTERVAL, interval_pairs, spike_alerts
from geotally.operators.windows import (DAY, HOUR, TEN_MINUTES, count_by_window, count_flags_by_window,
                                        first_windows, flat_window, windows_with_zeros)
from geotally.sources.tables import read_trips, read_zones

POINT_COLUMNS = ["taxi_type", "dropoff_ts", "dropoff_lon", "dropoff_lat"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, tables_dir)


def arrivals(df: DataFrame) -> DataFrame:
    """Yellow and green trips with a drop-off time: the rows that count as arrivals."""
    return filter_taxi_types(df.select(*POINT_COLUMNS)).where(F.col("dropoff_ts").isNotNull())


# --- hourly counts ----------------------------------------------------------

def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per drop-off hour, any taxi type."""
    return count_by_window(_trips(spark, tables_dir), "dropoff_ts", HOUR)


def taxi_type_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per drop-off hour and type tag as received (case and spaces kept)."""
    return count_by_window(_trips(spark, tables_dir), "dropoff_ts", HOUR, by=["taxi_type"])


def hourly_counts_offset(spark: SparkSession, tables_dir: str, offset: str = "30 minutes") -> DataFrame:
    """Hourly trip counts with windows starting ``offset`` past the hour."""
    return count_by_window(_trips(spark, tables_dir), "dropoff_ts", HOUR, offset=offset)


def filter_taxi_type(spark: SparkSession, tables_dir: str,
                     types: Iterable[str] = KNOWN_TYPES) -> DataFrame:
    """Archive trips whose type tag is exactly one of ``types``, all columns."""
    return filter_taxi_types(_trips(spark, tables_dir), types)


# --- geofence ---------------------------------------------------------------

def office_zones(spark: SparkSession, tables_dir: str,
                 names: Sequence[str] = OFFICE_ZONES) -> list[NamedZone]:
    return named_zones(read_zones(spark, tables_dir), names)


def geofence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with one boolean per office building: is the drop-off inside?"""
    zones = office_zones(spark, tables_dir)
    return with_zone_flags(_trips(spark, tables_dir).select(*POINT_COLUMNS), zones)


def geofence_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow and green trips ending inside either office building, each once."""
    zones = office_zones(spark, tables_dir)
    trips = filter_taxi_types(_trips(spark, tables_dir).select(*POINT_COLUMNS))
    return trips.where(inside_any(zones))


def geofence_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, yellow and green trips ending inside either office building."""
    return count_by_window(geofence_filter(spark, tables_dir), "dropoff_ts", HOUR)


def geofence_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip paired with every zone of the zone table containing its drop-off."""
    trips = _trips(spark, tables_dir).select(*POINT_COLUMNS)
    return join_zones(trips, read_zones(spark, tables_dir))


# --- zone arrival counts ----------------------------------------------------

def zone_window_counts(rows: DataFrame, zones: DataFrame, duration: str) -> DataFrame:
    """Arrivals per window for every zone, zeros kept for windows with any arrival.

    One scan: a left zone join keeps trips outside every zone (null zone), so
    one aggregate gives both the windows that saw a trip and the per-zone
    counts, which are then expanded to every zone.
    """
    tagged = join_zones(rows, zones, how="left")
    counted = (tagged.groupBy(F.window("dropoff_ts", duration).alias("window"), "zone")
               .agg(F.count("zone").alias("arrivals"))
               .select(*flat_window(), "zone", "arrivals"))
    return windows_with_zeros(counted, zone_names(zones))


def zone_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute arrivals for every zone, zeros kept for windows with any arrival."""
    return zone_window_counts(arrivals(_trips(spark, tables_dir)), read_zones(spark, tables_dir),
                              TEN_MINUTES)


def zone_daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per zone per UTC day for every zone, zeros kept for days with any
    arrival: the daily load of each zone, for capacity planning."""
    return zone_window_counts(arrivals(_trips(spark, tables_dir)), read_zones(spark, tables_dir), DAY)


def zone_pair_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute arrivals at the two office buildings, one column each, in window order."""
    return _office_window_counts(arrivals(_trips(spark, tables_dir)),
                                 office_zones(spark, tables_dir)).orderBy("window_start")


def _office_window_counts(rows: DataFrame, zones: Sequence[NamedZone],
                          duration: str = TEN_MINUTES) -> DataFrame:
    flags = {f"{z.zone}_count": z.contains(F.col("dropoff_lon"), F.col("dropoff_lat")) for z in zones}
    return count_flags_by_window(rows, "dropoff_ts", duration, flags)


def zone_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrivals per zone for every zone (no zero rows)."""
    rows = join_zones(arrivals(_trips(spark, tables_dir)), read_zones(spark, tables_dir))
    return count_by_window(rows, "dropoff_ts", HOUR, by=["zone"], name="arrivals")


def zone_arrival_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips per drop-off zone and pickup zone: where each zone's arrivals come from.

    A pickup outside every zone counts under a null pickup zone; a trip between
    overlapping zones counts once for every pair of them.
    """
    zones = read_zones(spark, tables_dir)
    trips = filter_taxi_types(_trips(spark, tables_dir).select(*POINT_COLUMNS, "pickup_lon", "pickup_lat"))
    ended = join_zones(trips.where(F.col("dropoff_ts").isNotNull()), zones).withColumnRenamed("zone", "dropoff_zone")
    both = (with_zones_at(ended, zones, "pickup_zones", "pickup_lon", "pickup_lat")
            .select("dropoff_ts", "dropoff_zone", F.explode_outer("pickup_zones").alias("pickup_zone")))
    return (count_by_window(both, "dropoff_ts", HOUR, by=["dropoff_zone", "pickup_zone"], name="trips")
            .select("window_start", "window_end", "dropoff_zone", "pickup_zone", "trips"))


def first_windows_of_office_counts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest windows of the office-building arrival table."""
    rows = arrivals(_trips(spark, tables_dir))
    return first_windows(_office_window_counts(rows, office_zones(spark, tables_dir)), n)


def office_weekday_profile(spark: SparkSession, tables_dir: str, start: str = "2015-11-01",
                           end: str = "2015-12-01") -> DataFrame:
    """Mean ten-minute arrivals per office building by weekday and time of day: the
    typical load that a surge is judged against. Every interval from ``start`` up to
    ``end`` (UTC) counts, with 0 where no trip ended."""
    zones = office_zones(spark, tables_dir)
    first, last = (F.lit(t).cast("timestamp") for t in (start, end))
    rows = arrivals(_trips(spark, tables_dir)).where((F.col("dropoff_ts") >= first) & (F.col("dropoff_ts") < last))

    def by_time(df: DataFrame, ts: str, count: str) -> DataFrame:
        return (df.groupBy("zone", (F.weekday(ts) + 1).alias("weekday"), F.date_format(ts, "HH:mm").alias("time_of_day"))
                .agg(F.count("*").alias(count)))

    every = spark.range(1).select(F.explode(F.array(*[F.lit(z.zone) for z in zones])).alias("zone"),
                                  F.sequence(first, last - F.expr(f"interval {TEN_MINUTES}"), F.expr(f"interval {TEN_MINUTES}")).alias("slots"))
    intervals = by_time(every.select("zone", F.explode("slots").alias("slot")), "slot", "intervals")
    tagged = rows.select(F.window("dropoff_ts", TEN_MINUTES)["start"].alias("slot"), F.explode(matched_zone_names(zones)).alias("zone"))
    load = F.coalesce("arrivals", F.lit(0)).cast("bigint")
    return (intervals.join(by_time(tagged, "slot", "arrivals"), ["zone", "weekday", "time_of_day"], "left")
            .select("zone", "weekday", "time_of_day", "intervals", load.alias("arrivals"), (load / F.col("intervals")).alias("mean_arrivals")))


# --- previous counts and surges ---------------------------------------------

def office_interval_pairs(rows: DataFrame, zones: Sequence[NamedZone],
                          interval: str = INTERVAL) -> DataFrame:
    """(zone, interval) arrival pairs at named zones from arrival rows."""
    tagged = rows.select("dropoff_ts", F.explode(matched_zone_names(zones)).alias("zone"))
    return interval_pairs(tagged, "dropoff_ts", "zone", interval)


def previous_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each office building's ten-minute arrivals with the previous interval's count."""
    pairs = office_interval_pairs(arrivals(_trips(spark, tables_dir)), office_zones(spark, tables_dir))
    return (pairs.where(F.col("arrivals") > 0)
            .select("zone", "window_start", "window_end", "arrivals", "prev_count"))


def office_alerts(rows: DataFrame, zones: Sequence[NamedZone]) -> DataFrame:
    pairs = office_interval_pairs(rows, zones)
    return spike_alerts(pairs, zone_labels(zones)[F.col("zone")])


def arrival_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge alerts at the two office buildings over the archive."""
    return office_alerts(arrivals(_trips(spark, tables_dir)), office_zones(spark, tables_dir))


def zone_alerts(rows: DataFrame, zones: DataFrame) -> DataFrame:
    tagged = join_zones(rows, zones, keep=("zone", "label"))
    pairs = interval_pairs(tagged, "dropoff_ts", "zone", INTERVAL, extra_keys=("label",))
    return spike_alerts(pairs, F.coalesce(F.col("label"), F.col("zone")))


def zone_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge alerts for every zone of the zone table over the archive."""
    return zone_alerts(arrivals(_trips(spark, tables_dir)), read_zones(spark, tables_dir))


def surge_summary(alerts: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone of the zone table: how many surge alerts it raised and its
    largest surge (most arrivals in an alerting interval, the earliest such
    interval on ties). Zones without an alert report 0 and null peaks.

    Alerts are few next to trips; they are reduced per zone (map-side partial
    aggregation) and then matched to the zone table with an equi-join.
    """
    peak_order = F.struct(-F.col("arrivals"), F.col("window_end"))
    per_zone = (alerts.groupBy("zone")
                .agg(F.count(F.lit(1)).alias("alert_count"),
                     F.max("arrivals").alias("peak_arrivals"),
                     F.min_by("prev_count", peak_order).alias("peak_prev_count"),
                     F.min_by("window_end", peak_order).alias("peak_window_end"),
                     F.min("window_end").alias("first_alert_end"),
                     F.max("window_end").alias("last_alert_end")))
    return (zones.select("zone").join(per_zone, "zone", "left")
            .select("zone", F.coalesce(F.col("alert_count"), F.lit(0)).cast("bigint").alias("alert_count"),
                    "peak_arrivals", "peak_prev_count", "peak_window_end",
                    "first_alert_end", "last_alert_end"))


def zone_surge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: number of surge alerts over the archive and the largest surge,
    to rank the zones that surge most."""
    zones = read_zones(spark, tables_dir)
    return surge_summary(zone_alerts(arrivals(_trips(spark, tables_dir)), zones), zones)
