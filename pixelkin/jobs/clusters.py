"""Near-duplicate clusters, updated incrementally from the hash log as files are added and rehashed.

A hash is *active* while it is the current hash of at least one path, and only active hashes are clustered. A new
hash can merge clusters. A hash is *retired* when no path references it any more, which can split its cluster.

A batch is applied as a numbered *step* with two commits. The first, to ``paths``, records the previous and new hash
of each changed path. The second, to ``clusters``, is derived from those rows alone. If a job stops between the two,
the next run therefore completes the step, regardless of which batch it is given.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, xxhash64

from pixelkin.jobs.catalogs import DEFAULT_BATCHES, iter_pending_batches
from pixelkin.operators.batching import bloom_filter_by_keys
from pixelkin.operators.crowds import min_neighbour_values
from pixelkin.operators.duplicates import COPY_RADIUS, with_cluster_names
from pixelkin.operators.records import (
    IMAGE_COLUMNS,
    IMAGE_KEY,
    TIME_ORDER,
    get_valid_deliveries,
)
from pixelkin.operators.skew import join_lookup
from pixelkin.operators.versions import keep_latest
from pixelkin.runtime import materialize, scratch_scope
from pixelkin.sources.stored import StoredTable

_PATH_KEY = ["img_path", "profile"]
_CLUSTER_KEY = ["cluster", "profile"]

_keep_latest_per_path = partial(keep_latest, keys=_PATH_KEY, order=TIME_ORDER)
_keep_latest_per_hash = partial(keep_latest, keys=IMAGE_KEY, order=["step"])


class IncrementalClusters:
    """The connected components of each profile's active hashes, linking hashes at most ``radius`` bits apart.

    The result matches a full recomputation, regardless of batch boundaries, order or replays. A step scans the
    stored rows, but reclusters only the clusters that gain or lose a hash, and writes only rows that change.
    """

    def __init__(self, spark: SparkSession, output: str, radius: int = COPY_RADIUS):
        self._spark, self._radius = spark, radius
        make_table = partial(StoredTable, spark, options={"compression": "zstd"})
        self.paths = make_table(f"{output}/paths", merge=_keep_latest_per_path)
        self.table = make_table(
            f"{output}/clusters",
            merge=_keep_latest_per_hash,
            settings={"radius": radius},
        )
        self.table.check_settings()

    def read(self) -> DataFrame:
        """Return ``(profile, hash, cluster, paths)`` for each active hash. A cluster's ID is its smallest hash."""
        return self.table.read().filter("paths > 0").drop("step")

    def update(
        self, batch: DataFrame, progress: dict | None = None
    ) -> IncrementalClusters:
        """Apply any subset of the log, ignoring invalid records and those older than their path's current record."""
        self._finish_step()
        step = self.paths.progress.get("step", 0) + 1
        with scratch_scope(self._spark):
            path_changes = self._moves(batch).withColumn("step", lit(step))
            if (
                progress
                or not self.paths.exists()
                or (path_changes := materialize(path_changes, "moves")).count()
            ):
                self.paths.add(path_changes, {**(progress or {}), "step": step})
        self._finish_step()
        return self

    def catch_up(
        self, log: DataFrame, batches: int = DEFAULT_BATCHES
    ) -> IncrementalClusters:
        """Apply the hours of ``log`` that are new or have changed, in at most ``batches`` batches."""
        self._finish_step()
        for batch, progress in iter_pending_batches(
            self.paths, log, "record_id", batches
        ):
            self.update(batch, progress)
        return self

    def _moves(self, batch: DataFrame) -> DataFrame:
        """Return the records that become the latest for their path, with the previous hash as ``left_hash``."""
        incoming = _keep_latest_per_path(
            get_valid_deliveries(batch).select(*_PATH_KEY, *TIME_ORDER, "hash")
        )
        if not self.paths.exists():
            return incoming.withColumn("left_hash", lit(None).cast("string"))
        incoming = materialize(incoming, "offered")
        versions = bloom_filter_by_keys(
            self.paths.read(merged=False), incoming, _PATH_KEY
        )
        existing = _keep_latest_per_path(
            versions.join(incoming, _PATH_KEY, "left_semi")
        )
        joined = incoming.join(
            existing.select(*_PATH_KEY, struct(*TIME_ORDER, "hash").alias("held")),
            _PATH_KEY,
            "left",
        )
        newer = joined.filter(
            isnull("held") | (struct(*TIME_ORDER, "hash") > col("held"))
        )
        return newer.select(*incoming.columns, col("held.hash").alias("left_hash"))

    def _finish_step(self) -> None:
        step = self.paths.progress.get("step", 0)
        if self.table.progress.get("step", 0) < step:
            with scratch_scope(self._spark):
                changed = self._changed_rows(
                    self.paths.read(merged=False).filter(col("step") == step)
                )
                self.table.add(
                    changed.select(
                        *IMAGE_COLUMNS, "cluster", "paths", lit(step).alias("step")
                    ),
                    {"step": step},
                )

    def _changed_rows(self, path_changes: DataFrame) -> DataFrame:
        """Return the hashes whose cluster or path count changes. Retired hashes get a null cluster."""
        deltas = path_changes.selectExpr(
            "profile", "stack(2, hash, 1, left_hash, -1) AS (hash, gain)"
        ).dropna()
        net_deltas = (
            deltas.groupBy(*IMAGE_KEY)
            .agg(F.sum("gain").alias("gain"))
            .filter("gain != 0")
        )
        if not self.table.exists():
            return with_cluster_names(
                net_deltas.withColumnRenamed("gain", "paths"), self._radius
            )

        net_deltas = materialize(net_deltas, "gains")
        counts = net_deltas.join(self._stored(net_deltas), IMAGE_KEY, "left")
        counts = materialize(
            counts.selectExpr(
                *IMAGE_COLUMNS, "cluster", "nvl(paths, 0) + gain AS paths"
            ),
            "counted",
        )
        affected_clusters = self._touched_clusters(
            born=counts.filter("cluster IS NULL"), retired=counts.filter("paths = 0")
        )
        members = self._members(affected_clusters).selectExpr(
            *IMAGE_COLUMNS, "cluster AS old_cluster", "paths AS old_paths"
        )
        affected_hashes = counts.join(members, IMAGE_KEY, "full").withColumn(
            "paths", coalesce("paths", "old_paths")
        )
        affected_hashes = materialize(affected_hashes, "affected")

        needs_reclustering = expr(
            "paths > 0 AND (cluster IS NULL OR old_cluster IS NOT NULL)"
        )
        reclustered = with_cluster_names(
            affected_hashes.filter(needs_reclustering).drop("cluster"), self._radius
        )
        recounted = affected_hashes.filter(~needs_reclustering).withColumn(
            "cluster", expr("if(paths > 0, cluster, NULL)")
        )
        return recounted.unionByName(
            reclustered.filter("NOT (cluster <=> old_cluster AND paths <=> old_paths)")
        )

    def _versions(self) -> DataFrame:
        """Return an unmerged scan that contains every active hash, but may also include stale rows."""
        return self.table.read(merged=False).filter("paths > 0")

    def _stored(self, hashes: DataFrame) -> DataFrame:
        """Return the latest row for each active hash in ``hashes``, without merging the rest of the table."""
        versions = bloom_filter_by_keys(
            self.table.read(merged=False), hashes, IMAGE_KEY
        )
        return _keep_latest_per_hash(
            versions.join(hashes, IMAGE_KEY, "left_semi")
        ).filter("paths > 0")

    def _touched_clusters(self, born: DataFrame, retired: DataFrame) -> DataFrame:
        """Return the clusters that lose a ``retired`` hash or have a member within the radius of a new (``born``) hash."""
        # Using digests as node IDs avoids copying the table. A collision would only recluster one extra cluster.
        existing_nodes = self._versions().select(
            *IMAGE_COLUMNS, xxhash64(*IMAGE_COLUMNS).alias("node")
        )
        new_hashes = born.select(*IMAGE_COLUMNS, xxhash64("hash").alias("newcomer"))
        matched_nodes = min_neighbour_values(
            existing_nodes, new_hashes, "newcomer", self._radius, ["profile"]
        )
        matched_nodes = materialize(matched_nodes.select("node"), "reached")
        neighbours = bloom_filter_by_keys(existing_nodes, matched_nodes, ["node"]).join(
            matched_nodes, "node", "left_semi"
        )
        neighbours = self._stored(materialize(neighbours.drop("node"), "neighbours"))
        return materialize(
            neighbours.select(*_CLUSTER_KEY)
            .union(retired.select(*_CLUSTER_KEY))
            .distinct(),
            "touched",
        )

    def _members(self, clusters: DataFrame) -> DataFrame:
        versions = bloom_filter_by_keys(self._versions(), clusters, _CLUSTER_KEY)
        candidates = materialize(
            join_lookup(versions, clusters, _CLUSTER_KEY, sampled=self._versions()),
            "sometime-members",
        )
        return candidates.join(
            self._stored(candidates), [*IMAGE_KEY, "step"], "left_semi"
        )
