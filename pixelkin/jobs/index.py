"""A persistent hash search index that is built incrementally.

The postings are partitioned into *shards*, each a range of one mask's buckets. A hash has one bucket per mask, so
the shards that can contain its matches are known up front, and Spark prunes all other partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelkin.functions.encoding import words_to_hash
from pixelkin.operators.crowds import find_nearest_matches
from pixelkin.operators.duplicates import COPY_RADIUS
from pixelkin.operators.masks import choose_masks
from pixelkin.operators.records import IMAGE_COLUMNS, IMAGE_KEY
from pixelkin.operators.similarity import WORDS, MaskJoin, bucket_range
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize
from pixelkin.sources.stored import StoredTable

POSTINGS_PER_SHARD = 2_000_000

# Limits the partition directories written per batch and the shard IDs that a lookup collects to the driver.
MAX_SHARDS = 16_384


class HashIndex:
    """An inverted index of every ``(profile, hash)`` added so far, for exact search within ``radius`` bits.

    The masks and shards are chosen on the first write, sized for ``expected_hashes`` in total and ``expected_batch``
    per lookup, and are saved with the index. A lookup of n hashes reads at most n shards per mask.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        radius: int = COPY_RADIUS,
        expected_hashes: int = 1_000_000_000,
        expected_batch: int = 1_000_000,
        postings_per_shard: int = POSTINGS_PER_SHARD,
    ):
        settings = StoredTable(spark, folder).saved_settings
        if settings is None:
            masks = choose_masks(radius, expected_hashes, expected_batch)
            shards_per_mask = max(
                1, min(expected_hashes // postings_per_shard, MAX_SHARDS // len(masks))
            )
            settings = {
                "radius": radius,
                "masks": [f"{mask:064x}" for mask in masks],
                "shards_per_mask": shards_per_mask,
            }
        elif "shards_per_mask" not in settings:
            raise ValueError(
                f"The index in {folder} has no shards; add its hashes to a new one"
            )
        elif radius > settings["radius"]:
            raise ValueError(
                f"The index in {folder} only covers {settings['radius']} bits, not {radius}"
            )
        self.table = StoredTable(
            spark, folder, settings=settings, partition_by=["shard"]
        )
        self._join = MaskJoin(
            [int(mask, 16) for mask in settings["masks"]], radius, ["profile"]
        )
        self._shards_per_mask = settings["shards_per_mask"]

    def hashes(self) -> DataFrame:
        """Return the indexed ``(profile, hash)`` rows."""
        return self._hashes_in(self.table.read())

    def postings_for(self, hashes: DataFrame) -> DataFrame:
        """Read postings from only the shards that can contain a match for the given ``(profile, hash)`` rows."""
        shards = self._with_shard(self._join.buckets(hashes)).select("shard").distinct()
        return self.table.read().filter(
            f"shard IN ({', '.join(str(row.shard) for row in shards.collect()) or -1})"
        )

    def add(self, records: DataFrame) -> int:
        """Append postings for the hashes that are not indexed yet, and return the number of hashes added."""
        new_hashes = materialize(records.select(*IMAGE_COLUMNS).distinct(), "hashes")
        table_exists = self.table.exists()
        if table_exists:
            new_hashes = materialize(
                new_hashes.join(
                    self._hashes_in(self.postings_for(new_hashes)),
                    IMAGE_KEY,
                    "left_anti",
                ),
                "new-hashes",
            )
        count = new_hashes.count()
        if count or not table_exists:
            self.table.add(self._with_shard(self._join.post(new_hashes, count).rows))
        return count

    def look_up(self, records: DataFrame) -> DataFrame:
        """Add the nearest indexed ``match_hash``, its ``distance``, and ``status``: ``known``, ``near`` or ``new``.

        The result reflects a snapshot of the index at call time, even if it is evaluated after later additions.
        """
        hashes = materialize(records.select(*IMAGE_COLUMNS).distinct(), "hashes")
        postings = self.postings_for(hashes)
        # Most lookups are exact matches, which a single equi-join resolves without computing distances.
        indexed = self._hashes_in(postings).selectExpr(
            "*", "hash AS match_hash", "0 AS distance"
        )
        queries = materialize(hashes.join(indexed, IMAGE_KEY, "left"), "asked")
        unmatched = queries.filter("distance IS NULL").select(*IMAGE_COLUMNS)
        near_matches = find_nearest_matches(
            unmatched, self._join.stored(postings.drop("shard"))
        )
        best_matches = near_matches.unionByName(queries.filter("distance = 0"))
        status_expr = "CASE WHEN distance IS NULL THEN 'new' WHEN distance = 0 THEN 'known' ELSE 'near' END AS status"
        joined = join_lookup(records, best_matches, IMAGE_KEY, "left")
        return joined.selectExpr(
            *records.columns, "match_hash", "distance", status_expr
        )

    def _with_shard(self, postings: DataFrame) -> DataFrame:
        return postings.withColumn("shard", bucket_range(self._shards_per_mask))

    def _hashes_in(self, postings: DataFrame) -> DataFrame:
        """Return ``(profile, hash)`` rows from the first mask's shards, which contain each hash exactly once."""
        return postings.filter(f"shard < {self._shards_per_mask}").select(
            "profile", words_to_hash(WORDS).alias("hash")
        )
