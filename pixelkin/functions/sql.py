"""Spark SQL registration for the hashing functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from pixelkin.functions.batches import pictures
from pixelkin.functions.decoding import register_decoder
from pixelkin.functions.encoding import WORD_COUNT
from pixelkin.functions.hashing import HASHERS, hash_picture, validate_profile
from pixelkin.runtime import configure_python_workers


def _compute_image_hashes(images: pa.Array, profiles: pa.Array) -> pa.Array:
    hashers = [
        HASHERS[validate_profile(profile, list(HASHERS))]
        for profile in profiles.to_pylist()
    ]
    if images.null_count == len(images):
        return pa.nulls(len(images), pa.string())
    hashes = [
        None if picture is None else hash_picture(picture, [hasher])[0]
        for picture, hasher in zip(pictures(images), hashers)
    ]
    return pa.array(hashes, pa.string())


def _word(name: str, index: int) -> str:
    return f"CAST(conv(substr(lpad({name}, 64, '0'), {16 * index + 1}, 16), 16, -10) AS BIGINT)"


def register_sql_functions(spark: SparkSession) -> None:
    """Add ``decode_image`` and ``image_header`` of bytes, ``image_hash(image, profile)`` and ``hash_distance(a, b)``.

    Unreadable bytes and invalid images give null. An unknown profile fails the statement.
    """
    configure_python_workers(spark)
    register_decoder(spark)
    spark.udf.register("image_hash", arrow_udf(_compute_image_hashes, "string"))
    distance_sql = " + ".join(
        f"bit_count({_word('a', index)} ^ {_word('b', index)})"
        for index in range(WORD_COUNT)
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION hash_distance(a STRING, b STRING) RETURNS INT RETURN {distance_sql}"
    )
