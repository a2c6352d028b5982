"""Predefined queries over a directory of corpus tables. Each is a function of ``(spark, data_dir)``.

The tables are ``<name>.parquet``: documents (doc_id, text, lang, source), labels (doc_id, toxic),
benchmark (item_id, text), embeddings (vec_id, embedding) and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from pixelkin.llm import warc
from pixelkin.llm.decontamination import Decontaminator, split_question_answer
from pixelkin.llm.frames import words_sha256
from pixelkin.llm.importance import ImportanceResampler
from pixelkin.llm.jaccard import JaccardJoin
from pixelkin.llm.language import LanguageIdentifier, PieceVocabulary
from pixelkin.llm.licenses import LicenseClassifier
from pixelkin.llm.mixing import SourceMix, assign_round_robin_weights
from pixelkin.llm.neighbours import HilbertCurveSearch
from pixelkin.llm.periodic import build_run_report
from pixelkin.llm.quality import QualityClassifier
from pixelkin.llm.substrings import RepeatedPassages
from pixelkin.llm.tokens import TokenCounter
from pixelkin.llm.toxicity import ToxicityClassifier
from pixelkin.llm.vocabularies import resolve_vocabulary_path
from pixelkin.runtime import make_scratch_path
from pixelkin.sources.tables import table_path

CONTEXT_TOKENS = 512

# Reference implementation of substring_dedup in plain DuckDB SQL, which enumerates every window.
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
starts AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
    FROM texts),
repeats AS (SELECT doc_id, start FROM starts QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a boolean column marking the deterministic third of documents held out for evaluation."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )


def fit_language_identifier(labelled_df: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, using the public multilingual vocabulary."""
    return LanguageIdentifier.train(
        labelled_df,
        PieceVocabulary.load(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")),
    )


def build_decontaminator(spark: SparkSession, data_dir: str) -> Decontaminator:
    return Decontaminator(
        read_table(spark, data_dir, "benchmark").select(
            "item_id", *split_question_answer("text")
        )
    )


def build_rebalancing_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with the corpus's word count, sources weighted 1, 2, 3, 1, ... by name, and at most three epochs."""
    return SourceMix(assign_round_robin_weights(docs, [1, 2, 3]), max_epochs=3)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.filter(~is_held_out())).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "bits_per_byte"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return HilbertCurveSearch(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    ).neighbours()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the rebalancing mix samples from each document."""
    docs = read_table(spark, data_dir, "documents")
    return build_rebalancing_mix(docs).plan(docs).drop("key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    return LicenseClassifier.train(spark).scan(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a classifier trained without labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return QualityClassifier.train(docs).score(docs).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on all texts and the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = ToxicityClassifier.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return classifier.score(docs, threshold=0.7).select(
        "doc_id", is_held_out(), "score", "predicted"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    ).groups()


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record."""
    archive_dir = make_scratch_path(spark, "archives")
    warc.write_deduplicated(
        warc.pages_as_captures(read_table(spark, data_dir, "pages")), archive_dir
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context window."""
    counts = TokenCounter.load(resolve_vocabulary_path("byte_bpe_50k.json")).count(
        read_table(spark, data_dir, "documents")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by a benchmark item, and by which one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return build_decontaminator(spark, data_dir).report(docs).drop("text")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic run count, longest run, and digests of the runs and the remaining text."""
    return build_run_report(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = RepeatedPassages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 50
    ).deduplicated()
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", words_sha256("kept_text").alias("kept_sha256")
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank those selected in the 10% sample."""
    docs = read_table(spark, data_dir, "documents")
    resampler = ImportanceResampler.fit(
        docs, read_table(spark, data_dir, "benchmark"), max_ngram=1, buckets=10_000
    )
    resampled = resampler.draw(docs, share=0.1, min_words=20, seed=2024)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
