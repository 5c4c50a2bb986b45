"""Zone PageRank, shortest paths and catchment areas. Trips are scanned once and aggregated by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.measures import sum_columns
from meterlake.functions.times import duration_minutes, has_plausible_duration
from meterlake.operators.graph import page_rank, pointer_components, shortest_paths
from meterlake.operators.ordering import count_values, exact_quantiles
from meterlake.plans.inputs import read_clean_trips
from meterlake.sources.schemas import ROUTE
from meterlake.sources.workspace import materialise

_EDGE_COLUMNS = ["origin", "destination"]


def compute_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank, with edges weighted by trip count."""
    edges = _count_trips_by_route(trips.dropna(subset=list(ROUTE)))
    zero = F.lit(0)
    endpoints = edges.select("origin", "weight", zero).union(
        edges.select("destination", zero, "weight")
    )
    totals = (
        endpoints.toDF("node", "departures", "arrivals")
        .groupBy("node")
        .agg(*sum_columns("departures", "arrivals"))
    )
    return totals.join(page_rank(edges, damping), "node").withColumnRenamed(
        "node", "locationid"
    )


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path travel times between zones, alongside the direct time where an edge exists.

    An edge requires at least ``min_trips`` trips with a plausible duration and is weighted by their median duration.
    """
    duration_counts = count_values(
        _filter_inter_zone_trips(trips).filter(has_plausible_duration()),
        ROUTE,
        duration_minutes(),
    )
    medians = exact_quantiles(
        duration_counts, ROUTE, {"length": 50}, F.sum("n").alias("trips")
    )
    edges = materialise(
        medians.filter(F.col("trips") >= min_trips)
        .drop("trips")
        .toDF(*_EDGE_COLUMNS, "length")
    ).read()
    paths = shortest_paths(edges).withColumnRenamed("length", "best_minutes")
    return paths.join(
        edges.withColumnRenamed("length", "direct_minutes"), _EDGE_COLUMNS, "left"
    )


def find_catchments(trips: DataFrame) -> DataFrame:
    """Link each zone to its most frequent destination and return the connected components as catchment areas.

    Ties are broken by the lowest destination id. Each area's id is its lowest zone id.
    """
    edges = _count_trips_by_route(_filter_inter_zone_trips(trips))
    endpoints = edges.unionByName(
        edges.select(F.col("destination").alias("origin")), allowMissingColumns=True
    )
    sort_key = F.when(F.isnotnull("weight"), F.struct(-F.col("weight"), "destination"))
    pointers = endpoints.groupBy(F.col("origin").alias("node")).agg(
        F.min_by("destination", sort_key).alias("target")
    )
    components = pointer_components(pointers)
    areas = components.groupBy("component").agg(
        F.min("node").alias("area_id"), F.count("*").alias("area_zones")
    )
    return components.join(areas, "component").select(
        F.col("node").alias("locationid"),
        F.col("target").alias("main_destination"),
        "area_id",
        "area_zones",
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hub zones by running PageRank on the trip graph."""
    return compute_flow_rank(read_clean_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between zones, including pairs with few or no direct trips."""
    return compute_shortest_travel_times(read_clean_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into catchment areas by their most frequent destination."""
    return find_catchments(read_clean_trips(spark, data_dir))


def _filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pulocationid") != F.col("dolocationid"))


def _count_trips_by_route(trips: DataFrame) -> DataFrame:
    return materialise(
        trips.groupBy(*ROUTE).count().toDF(*_EDGE_COLUMNS, "weight")
    ).read()
