"""Entry points for running the graph analyses on a directory of consolidated tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.graph import communities, flow_rank, paths
from farelake.sources.tables import read_trips


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones using PageRank weighted by trip count."""
    return flow_rank.flow_rank(read_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones over the observed routes."""
    return paths.fastest_paths(paths.observed_legs(read_trips(spark, data_dir)))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using Louvain community detection."""
    return communities.zone_communities(read_trips(spark, data_dir))
