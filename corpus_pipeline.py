"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
fits any model it needs on its own input. The first four stages only filter rows and never modify them.
All stages accept an empty table and pass extra columns through, regardless of their names.
Texts of any length are processed without truncation, using memory on the order of tens of times the text size.

    spark-submit corpus_pipeline.py <tables directory> <new output directory>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pixelkin.llm import queries
from pixelkin.llm.jaccard import JaccardJoin
from pixelkin.llm.quality import QualityClassifier
from pixelkin.runtime import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a language identification score below 0.5.

    The model is trained on rows with a non-null ``lang``. Gibberish and scripts absent from those rows match no
    language. A score of exactly 0.5 is kept. Long texts are scored in full, and duplicate rows get the same result.
    """
    return queries.fit_language_identifier(docs).keep_identified(docs, min_score=0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no words, or have a quality score below 0.5.

    A score of exactly 0.5 is kept. Long texts are scored in full, and duplicate rows get the same result.
    """
    return QualityClassifier.train(docs).keep_good(docs, threshold=0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Texts without words are not clustered. Null ids sort last, and ties on id are broken by the smallest text digest.
    Long texts are compared in full, and identical rows count once.
    """
    return JaccardJoin(docs, threshold=0.75, shingle_words=5).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain an item from the benchmark table. Null and empty texts are kept.

    Items are matched at any position in a text of any length, and duplicate rows get the same result.
    """
    return queries.build_decontaminator(spark, sf_dir).keep_clean(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Adds ``epoch`` and ``n_words``.

    One text per source, of any length, is truncated to meet the exact word budget. Texts without words are dropped,
    duplicate rows are counted separately, and existing ``epoch`` and ``n_words`` columns are overwritten.
    """
    return queries.build_rebalancing_mix(docs).apply(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
