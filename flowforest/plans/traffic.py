"""Traffic and attack analysis by service, by host and by connections between hosts."""

from pyspark.sql import DataFrame, SparkSession

from flowforest.operators import traffic
from flowforest.sources.tables import read_table


def attack_share_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session counts, attack share and bytes by service and protocol, with subtotals."""
    return traffic.attack_share_by_service(
        _read_sessions(spark, data_dir), read_table(spark, data_dir, "category_codes")
    )


def recent_connection_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session, count similar sessions among the latest 100 network-wide, which no single sensor observes."""
    return traffic.recent_connection_counters(_read_sessions(spark, data_dir))


def source_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct hosts and ports each source contacts per day, to help detect scanners."""
    return traffic.source_fanout(_read_sessions(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return host pairs with at least 0.1% of all bytes, an early indicator of floods and data exfiltration."""
    return traffic.top_talkers(_read_sessions(spark, data_dir))


def attack_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of hosts linked by attacks, to show the extent of each campaign."""
    return traffic.attack_host_groups(_read_sessions(spark, data_dir))


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_sessions")
