"""Session-to-host lookup table, optimized for selective reads by session ID."""

from pyspark.sql import DataFrame

from flowforest.sources import files

# Scans prune row groups by their min/max ID statistics, so small row groups make lookups cheap.
_ROW_GROUP_BYTES = 1024 * 1024


class HostTable:
    """A copy of ``session_id``, ``srcip`` and ``dstip`` from the static ``sessions`` table, sorted by ID.

    It is written to ``location`` on first use.
    """

    def __init__(self, location: str, sessions: DataFrame, max_pushed_ids: int = 1000):
        self._location = str(location)
        self._hosts = sessions.select("session_id", "srcip", "dstip")
        self._max_pushed_ids = max_pushed_ids

    def around(self, df: DataFrame) -> DataFrame:
        """Return the hosts for a superset of the sessions referenced by ``df``.

        Up to ``max_pushed_ids`` IDs are pushed down as an ``IN`` filter; beyond that, a min/max range filter is used.
        """
        spark = df.sparkSession
        if not files.exists(spark, files.join_path(self._location, "_SUCCESS")):
            writer = self._hosts.orderBy("session_id").write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.mode("overwrite").parquet(self._location)
        ids_df = df.select("session_id").dropna().distinct()
        id_literals = [
            str(session_id) for (session_id,) in ids_df.take(self._max_pushed_ids + 1)
        ]
        if len(id_literals) > self._max_pushed_ids:
            predicate = "BETWEEN {} AND {}".format(
                *ids_df.selectExpr("min(session_id)", "max(session_id)").first()
            )
        else:
            predicate = f"IN ({', '.join(id_literals) or 'NULL'})"
        return (
            spark.read.schema(self._hosts.schema)
            .parquet(self._location)
            .filter(f"session_id {predicate}")
        )
