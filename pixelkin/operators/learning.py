"""Supervised learning from labelled images. Models are fitted only on rows in the ``train`` fold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, zip_with

from pixelkin.functions.encoding import HASH_BITS, hash_distance, hash_words
from pixelkin.functions.hashing import AVERAGE, DIFFERENCE, FAST, STANDARD, Hasher
from pixelkin.operators.accuracy import (
    PROFILE_HASHERS,
    distances_to_consensus,
    join_pairs,
    pair_distances,
    fill_missing_thresholds,
)
from pixelkin.operators.bits import count_bits
from pixelkin.operators.cells import CoarseQuantiser
from pixelkin.operators.crowds import (
    min_neighbour_values,
    nearest_neighbours,
    assign_node_ids,
)
from pixelkin.operators.duplicates import EDIT_RADIUS
from pixelkin.operators.hashing import hash_images_multi
from pixelkin.operators.similarity import WORDS
from pixelkin.operators.skew import join_lookup
from pixelkin.runtime import materialize

# The pair classifier uses the Hamming distance under each of these hashers as a feature.
PAIR_FEATURES = {
    "standard": STANDARD,
    "coarse": Hasher(hash_size=8),
    "fast": FAST,
    "average": AVERAGE,
    "difference": DIFFERENCE,
}

# Within this radius, a mask join finds prototypes more cheaply than probing cells, with at most this miss rate.
FAMILY_RADIUS, _FAMILY_MISS_RATE = 40, 0.02


def learn_threshold(
    pairs: DataFrame, images: DataFrame, hashers: Mapping[str, Hasher] = PROFILE_HASHERS
) -> DataFrame:
    """Return each profile's smallest threshold that maximizes training accuracy, with its train and test accuracy."""
    distances_df = pair_distances(
        pairs.filter("fold IN ('train', 'test')"), images, hashers, "profile"
    )
    count_exprs, score_exprs = [], []
    for fold in ("train", "test"):
        count_exprs += [
            f"count_if(fold = '{fold}' AND is_same) AS {fold}_same",
            f"count_if(fold = '{fold}' AND NOT is_same) AS {fold}_different",
        ]
        score_exprs += [
            f"sum({fold}_same + {fold}_different) OVER (PARTITION BY profile) AS {fold}_pairs",
            f"""sum({fold}_same - {fold}_different) OVER (PARTITION BY profile ORDER BY threshold)
                + sum({fold}_different) OVER (PARTITION BY profile) AS {fold}_right""",
        ]
    counts_df = distances_df.groupBy("profile", "distance").agg(*map(expr, count_exprs))
    scored_df = fill_missing_thresholds(counts_df, "profile", hashers).selectExpr(
        "profile", "threshold", *score_exprs
    )
    rank_expr = "row_number() OVER (PARTITION BY profile ORDER BY train_right DESC, threshold) AS place"
    best_df = scored_df.selectExpr("*", rank_expr).filter("place = 1")
    return best_df.selectExpr(
        "profile",
        "threshold",
        "train_pairs",
        "test_pairs",
        "try_divide(train_right, train_pairs) AS train_accuracy",
        "try_divide(test_right, test_pairs) AS test_accuracy",
    )


def rank_bits(pairs: DataFrame, hashed_df: DataFrame, top_k: int = 64) -> DataFrame:
    """Rank hash bits by their flip rate between different images minus their flip rate between duplicates.

    ``hashed_df`` contains ``(image_id, hash)`` for the valid images. The ``top_k`` bits are marked as ``chosen``.
    """
    train_df = join_pairs(
        pairs.filter("fold = 'train' AND is_same IS NOT NULL"), hashed_df
    )
    xor_words = [
        a.bitwiseXOR(b) for a, b in zip(hash_words("hash_a"), hash_words("hash_b"))
    ]
    count_exprs = (
        "sum(ones) FILTER (WHERE is_same) AS same_flips",
        "sum(ones) FILTER (WHERE NOT is_same) AS different_flips",
        "sum(rows) FILTER (WHERE is_same) AS same",
        "sum(rows) FILTER (WHERE NOT is_same) AS different",
    )
    counts_df = (
        count_bits(train_df, ["is_same"], xor_words)
        .groupBy("bit_no")
        .agg(*map(expr, count_exprs))
    )
    bits_df = pairs.sparkSession.range(HASH_BITS, numPartitions=1).selectExpr(
        "int(id) AS bit_no"
    )
    # Cross-multiply the two rates instead of dividing, so that equal gains tie exactly.
    gain = (
        "CAST(different_flips AS DECIMAL(16)) * greatest(same, 1)"
        " - CAST(same_flips AS DECIMAL(16)) * greatest(different, 1)"
    )
    filled_df = bits_df.join(counts_df, "bit_no", "left").fillna(0)
    ranked_df = filled_df.selectExpr(
        "bit_no",
        "same_flips",
        "different_flips",
        f"row_number() OVER (ORDER BY {gain} DESC, bit_no) AS rank_no",
    )
    return ranked_df.selectExpr("*", f"rank_no <= {top_k} AS chosen")


def shorten_hashes(hashed_df: DataFrame, bit_numbers: Sequence[int]) -> DataFrame:
    """Replace ``hash`` with ``short_hash``: up to 64 selected bits, most significant first, as 16 hex digits."""
    if not 1 <= len(bit_numbers) <= 64:
        raise ValueError(f"A short hash has 1 to 64 bits, not {len(bit_numbers)}")
    packed_bits = " | ".join(
        f"shiftleft(bigint(getbit({WORDS[bit // 64]}, {63 - bit % 64})), {shift})"
        for shift, bit in enumerate(reversed(bit_numbers))
    )
    other_cols = [name for name in hashed_df.columns if name != "hash"]
    words_df = hashed_df.withColumns(dict(zip(WORDS, hash_words("hash"))))
    return words_df.selectExpr(
        *other_cols, f"lower(lpad(hex({packed_bits}), 16, '0')) AS short_hash"
    )


def pair_features(pairs: DataFrame, images: DataFrame) -> DataFrame:
    """Return labelled pairs of valid images with one distance column per hasher. All features are symmetric."""
    hashed_df = hash_images_multi(
        images.select("image_id", "image"), list(PAIR_FEATURES.values())
    )
    labelled_df = join_pairs(pairs.filter("is_same IS NOT NULL"), hashed_df)
    distances_df = labelled_df.withColumn(
        "distances", zip_with("hashes_a", "hashes_b", hash_distance)
    )
    feature_exprs = [
        f"distances[{index}] AS {name}" for index, name in enumerate(PAIR_FEATURES)
    ]
    return distances_df.selectExpr("label_id", "is_same", "fold", *feature_exprs)


def fit_pair_classifier(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the distances, or a constant model if the training fold is missing a class."""
    train_df = features.filter("fold = 'train'").selectExpr(
        *PAIR_FEATURES, "double(is_same) AS label"
    )
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        probability = 0.5 if positive_rate is None else positive_rate
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {probability}D AS probability FROM __THIS__"
                )
            ]
        )
    assembler = VectorAssembler(inputCols=list(PAIR_FEATURES), outputCol="features")
    classifier = LogisticRegression(
        probabilityCol="class_probabilities", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return ``(label_id, is_same, probability, predicted)`` for each row from :func:`pair_features`."""
    scored_df = model.transform(features)
    if "probability" not in scored_df.columns:
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(col("class_probabilities"))[1]
        )
    return scored_df.selectExpr(
        "label_id", "is_same", "probability", "probability >= 0.5 AS predicted"
    )


def fit_family_prototypes(members: DataFrame, radius: int = EDIT_RADIUS) -> DataFrame:
    """Reduce ``(family_id, hash)`` training rows to ``(hash, family_id, support)`` prototypes.

    A family's consensus hash represents all its members within ``radius`` bits, which shrinks dense
    families; more distant members become their own prototypes. A prototype within ``radius`` bits of
    another family's prototype with higher support is treated as label noise and dropped.
    """
    distances_df = distances_to_consensus(members)
    support_df = distances_df.groupBy(
        expr(f"if(distance <= {radius}, consensus_hash, hash) AS hash"), "family_id"
    ).count()
    candidates_df = assign_node_ids(
        support_df.groupBy("hash").agg(
            expr("min(struct(-count AS weakness, family_id)) AS claim")
        )
    )
    best_neighbour_df = min_neighbour_values(
        candidates_df, candidates_df, "claim", radius
    ).withColumnRenamed("claim", "rival")
    is_mislabelled = (
        "rival.family_id != claim.family_id AND rival.weakness < claim.weakness"
    )
    prototypes_df = candidates_df.join(best_neighbour_df, "node").filter(
        f"NOT ({is_mislabelled})"
    )
    return prototypes_df.selectExpr(
        "hash", "claim.family_id", "-claim.weakness AS support"
    )


def predict_families(
    prototypes: DataFrame,
    hashed_df: DataFrame,
    quantiser: CoarseQuantiser | None = None,
) -> DataFrame:
    """Add ``predicted_family`` from the nearest prototype found at any distance, or null if there are no prototypes.

    Typical near-duplicates are matched by a distance join. Only unmatched hashes probe the cells of ``quantiser``,
    which index every prototype. If no quantiser is given, one is fitted to the prototypes first.
    """
    candidates_df = prototypes.selectExpr("hash", "-support AS weakness", "family_id")
    tie_breakers = ["weakness", "family_id"]
    hashes_df = materialize(hashed_df.select("hash").distinct(), "hashes")
    matched_df = nearest_neighbours(
        hashes_df,
        candidates_df,
        FAMILY_RADIUS,
        ties=tie_breakers,
        miss_rate=_FAMILY_MISS_RATE,
    )
    matched_df = materialize(matched_df, "near")
    unmatched_df = materialize(
        hashes_df.join(matched_df, "hash", "left_anti"), "unanswered"
    )
    fallback_df = (quantiser or CoarseQuantiser.fit(prototypes)).nearest(
        unmatched_df, candidates_df, tie_breakers
    )
    predictions_df = matched_df.unionByName(fallback_df).selectExpr(
        "hash", "family_id AS predicted_family"
    )
    return join_lookup(hashed_df, predictions_df, ["hash"], "left").select(
        *hashed_df.columns, "predicted_family"
    )
