"""Traffic aggregations across sessions: services, hosts and connections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    grouping,
    lit,
    nullif,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
)

from flowforest.functions.columns import (
    to_decimal,
    is_binary_label,
    normalize_text,
    normalize_text_or_unknown,
    utc_date,
)
from flowforest.operators.components import find_component_roots
from flowforest.operators.lookup import look_up
from flowforest.operators.ordering import with_global_row_number
from flowforest.runtime import checkpoint
from flowforest.schema import ATTACK

# Columns on which a recent session must match the current one to increment each counter.
_SIMILARITIES = {
    "same_source": ("srcip",),
    "same_destination": ("dstip",),
    "same_pair": ("srcip", "dstip"),
    "same_source_service": ("srcip", "service"),
    "same_source_port": ("srcip", "dsport"),
}

# Sketches keep the 2^13 smallest hashes: exact up to that cardinality, with about 1% error above it.
_SKETCH_BITS = 13


def attack_share_by_service(
    sessions: DataFrame, category_codes: DataFrame
) -> DataFrame:
    """Roll up session, attack and byte totals by service and protocol name, by service, and overall."""
    protocol_names = (
        category_codes.filter(col("field_name") == "proto")
        .groupBy(col("code").cast("string").alias("proto"))
        .agg(F.min("category").alias("name"))
    )
    agg_exprs = {
        "session_count": count("*"),
        "labelled_count": count_if(is_binary_label("label")),
        "attack_count": count_if(col("label") == ATTACK),
        "total_bytes": F.sum(coalesce("sbytes", lit(0)) + coalesce("dbytes", lit(0))),
    }
    protocol = coalesce(nullif(coalesce("name", "proto"), lit("")), lit("unknown"))
    detail_level = 2 - grouping("service") - grouping("protocol")
    return (
        sessions.groupBy("service", "proto")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {
                "service": normalize_text_or_unknown("service"),
                "proto": normalize_text("proto"),
            }
        )
        .join(protocol_names, "proto", "left")
        .withColumn("protocol", protocol)
        .rollup("service", "protocol")
        .agg(
            detail_level.cast("int").alias("detail"),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
        .fillna("*", ["service", "protocol"])
        .select(
            "detail",
            "service",
            "protocol",
            "session_count",
            "labelled_count",
            "attack_count",
            try_divide("attack_count", "labelled_count").alias("attack_share"),
            "total_bytes",
        )
    )


def recent_connection_counters(
    sessions: DataFrame, window_size: int = 100, block_size: int = 5000
) -> DataFrame:
    """Count each session's matches among the last ``window_size`` sessions network-wide, including itself.

    The globally ordered sessions are partitioned into equal-sized blocks. Each block also gets a copy of
    the rows just before it, so blocks can be processed independently regardless of host skew.
    """
    ordered = with_global_row_number(
        sessions.select(
            "session_id", "ltime", "srcip", "dstip", "service", "dsport"
        ).filter("ltime IS NOT NULL AND srcip IS NOT NULL AND dstip IS NOT NULL"),
        ["ltime", "session_id"],
    )
    primary_block = F.expr(f"position DIV {block_size}")
    last_overlapping_block = F.expr(f"(position + {window_size - 1}) DIV {block_size}")

    def count_recent_matches(columns: tuple[str, ...]) -> Column:
        window = (
            Window.partitionBy("block", *columns)
            .orderBy("position")
            .rangeBetween(1 - window_size, 0)
        )
        return count("*").over(window).cast("int")

    return (
        ordered.withColumn(
            "block", explode(sequence(primary_block, last_overlapping_block))
        )
        .repartition("block")
        .withColumns(
            {
                name: count_recent_matches(columns)
                for name, columns in _SIMILARITIES.items()
            }
        )
        .filter(col("block") == primary_block)
        .select("session_id", *_SIMILARITIES)
    )


def source_fanout(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate distinct destination hosts and ports per source and UTC day.

    Theta sketches bound each task's shuffle output for high-cardinality sources such as scanners,
    and depend only on the set of values.
    """

    def estimate_distinct_count(column: str) -> Column:
        # Sketches ignore empty strings, so add a prefix to count them as a value.
        return theta_sketch_estimate(
            theta_sketch_agg(concat(lit(":"), column), _SKETCH_BITS)
        )

    return (
        sessions.filter("srcip IS NOT NULL AND stime IS NOT NULL")
        .groupBy("srcip", utc_date("stime").alias("session_date"))
        .agg(
            count("*").alias("session_count"),
            estimate_distinct_count("dstip").alias("distinct_hosts"),
            estimate_distinct_count("dsport").alias("distinct_ports"),
        )
    )


def top_talkers(sessions: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return exact byte totals for source-destination pairs with at least ``1 / share_denominator`` of all bytes."""
    transfers = sessions.filter("srcip IS NOT NULL AND dstip IS NOT NULL").selectExpr(
        "srcip", "dstip", "greatest(sbytes, 0L) + greatest(dbytes, 0L) AS bytes"
    )
    return (
        transfers.groupBy("srcip", "dstip")
        .agg(F.sum("bytes").alias("pair_bytes"))
        .withColumn("total_bytes", transfers.agg(F.sum("bytes")).scalar())
        .filter(
            (col("pair_bytes") > 0)
            & (to_decimal("pair_bytes") * share_denominator >= col("total_bytes"))
        )
    )


def attack_host_groups(sessions: DataFrame) -> DataFrame:
    """Return each host in the attack graph with its connected component and counts of attacks sent and received."""
    attack_edges = checkpoint(
        sessions.filter(col("label") == ATTACK)
        .filter("srcip IS NOT NULL AND dstip IS NOT NULL")
        .groupBy("srcip", "dstip")
        .count()
    )
    component_roots = find_component_roots(attack_edges.select("srcip", "dstip")).toDF(
        "host", "group_host"
    )
    component_sizes = component_roots.groupBy("group_host").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        attack_edges.selectExpr(
            "stack(2, srcip, count, 0L, dstip, 0L, count) AS (host, sent, received)"
        )
        .groupBy("host")
        .agg(
            F.sum("sent").alias("attacks_sent"),
            F.sum("received").alias("attacks_received"),
        )
        .join(component_roots, "host", "left")
        .withColumn("group_host", coalesce("group_host", "host"))
        .transform(look_up, component_sizes, ["group_host"], spread_by="host")
        .fillna(1, ["group_size"])
        .select("host", "group_host", "group_size", "attacks_sent", "attacks_received")
    )
