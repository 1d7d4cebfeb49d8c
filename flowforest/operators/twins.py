"""Detection of sessions with duplicate feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when, xxhash64

from flowforest.functions.arrays import columns_to_array
from flowforest.operators.lookup import look_up
from flowforest.runtime import broadcast_if_small, checkpoint
from flowforest.schema import ATTACK, NORMAL


def find_feature_duplicates(examples: DataFrame) -> DataFrame:
    """Find sessions with identical features, which can leak across a train/test split or have conflicting labels.

    Each row has its ``label``, the group's minimum session id as ``group_id``, the group's ``normal_rows`` and
    ``attack_rows``, and the label's ``standing`` in the group: unanimous, majority, minority or tied. Hashes are
    counted first, so full feature vectors are shuffled and compared only for candidate duplicates.
    """
    assembled = examples.select(
        "session_id", "label", columns_to_array().alias("features")
    )
    hashed = checkpoint(assembled.withColumn("hash", xxhash64("features")))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = checkpoint(
        hashed.join(broadcast_if_small(duplicate_hashes), "hash", "left_semi")
    )
    groups = candidates.groupBy("features").agg(
        F.min("session_id").alias("group_id"),
        count_if(col("label") == NORMAL).alias("normal_rows"),
        count_if(col("label") == ATTACK).alias("attack_rows"),
    )
    normal_rows = col("normal_rows")
    attack_rows = col("attack_rows")
    label_agreement = (
        when(least(normal_rows, attack_rows) == 0, "unanimous")
        .when(normal_rows == attack_rows, "tied")
        .when((col("label") == ATTACK) == (attack_rows > normal_rows), "majority")
        .otherwise("minority")
    )
    return (
        look_up(candidates, groups, ["features"], spread_by="session_id")
        .filter(normal_rows + attack_rows > 1)
        .select(
            "session_id",
            "label",
            "group_id",
            normal_rows,
            attack_rows,
            label_agreement.alias("standing"),
        )
    )
