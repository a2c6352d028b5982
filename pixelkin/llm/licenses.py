"""Detect license statements with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over word unigrams and bigrams classifies text as a known license
family, a license of ``unknown`` family, or ordinary text. Probabilities are calibrated on held-out
paragraphs. A predicted family is confirmed only if its probability reaches a threshold calibrated on
licenses outside the known families, and the paragraph contains most of one of that family's templates.

Paragraphs that name a license are classified per clause, so one paragraph can yield several licenses. Negated
grants are removed, and a name confirms a family only if it appears in a sentence with grant wording or as a
standalone label. Full license texts also name other licenses, so the longest template match takes precedence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    lower,
    percentile,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pixelkin.functions.columns import with_pushdown_barrier, bind_once
from pixelkin.llm.frames import create_literal_df
from pixelkin.llm.license_templates import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    OTHER_LICENSE_NAMES,
)
from pixelkin.runtime import materialize

ORDINARY = "ordinary"
UNKNOWN = "unknown"
RESERVED = "all-rights-reserved"
FAMILIES = sorted(LICENSE_NAMES | LICENSE_NOTICES)
CLASSES = [ORDINARY, UNKNOWN, *FAMILIES]

# A line break ends a paragraph if it follows the end of a sentence or precedes a line without words.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\p{L}\p{N}\n]*+\n))"

_SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
_NEXT_LICENSE = r"(?<!\s)\s++(?:or|and|OR|AND)\s+(?=(?:under|the|an?)\s|\p{Lu})|,\s+(?=the\s+\p{Lu})"

_GRANTING_WORDS = (
    r"under|unter|sous|bajo|subject\s+to|(?:governed|covered)\s+by|licen[sc]ed|uses"
)
_GRANT = rf"(?i)\b(?:{_GRANTING_WORDS})\b|licen[sc]e(?:-identifier)?\W?\s?[:=]"

# A negation shortly before grant wording applies to the rest of its clause.
_NEGATION = r"\b(?:not|cannot|never|no\s+longer|neither|nor)|n['’]t"
_DENIAL = (
    rf"(?is)(?:{_NEGATION})\s+(?:(?!except|only)[\w-]+\s+){{0,3}}?(?:{_GRANTING_WORDS}|in(?:to)?\s+the\s+public)\b"
    r"[^;]*?(?=;|\bbut\b|\z)"
)

# Labels, such as titles and caption suffixes, are delimited by these characters and contain no prose words.
_LABEL_BREAK = r"[,;:()\[\]|\n–—]"
_PROSE_WORD = r"(?<![\w-])(?!licen[sc]e|version|or\b|later|only)\p{Ll}{2}"

# Unweighted marker tokens: the prefix for bigrams in a grant, and the sentinel for a clause that grants nothing.
_GRANTED, _NO_GRANT = "+", "-"

# Words and numbers too common to use as unigram features. Bigrams of two stop words are also dropped.
_STOP_WORDS = "a all an and any are as at be by for i in is it its los no of on or that the this to was with".split()
_STOP_WORDS += [*"0123456789", "2020"]

# Ordinary text is far more common in a corpus than in the training set, so unconfirmed matches need a strict threshold.
_MAX_ORDINARY_PROBABILITY = 0.1

_NUM_VARIANTS = 6
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8]


def _words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters or digits, normalizing "licence" to "license"."""
    normalized = F.replace(
        F.replace(lower(text), lit("licenc"), lit("licens")), lit("gplv"), lit("gpl v")
    )
    return regexp_extract_all(normalized, lit(r"[a-zß-ɏ]+|[0-9]+"), 0)


def _bigrams(words: Column) -> Column:
    num_pairs = greatest(size(words) - 1, lit(0))
    pairs = zip_with(
        F.slice(words, 1, num_pairs),
        F.slice(words, 2, num_pairs),
        lambda first, second: when(
            ~(first.isin(_STOP_WORDS) & second.isin(_STOP_WORDS)),
            concat_ws(" ", first, second),
        ),
    )
    return array_distinct(array_compact(pairs))


def _ngrams(words: Column) -> Column:
    return concat(array_except(words, lit(_STOP_WORDS)), _bigrams(words))


def _mark_as_granted(bigrams: Column) -> Column:
    return transform(bigrams, lambda bigram: concat(lit(_GRANTED), bigram))


def _extract_clause_ngrams(paragraph: Column) -> Column:
    """Return the n-grams of each non-negated clause, followed by marked copies of the bigrams in its grants."""

    def featurize_clause(clause: Column, grant_spans: Column) -> Column:
        grant_bigrams = _mark_as_granted(
            flatten(
                transform(grant_spans, lambda span: bind_once(_words(span), _bigrams))
            )
        )
        markers = bind_once(
            grant_bigrams,
            lambda bigrams: when(size(bigrams) > 0, bigrams).otherwise(
                lit([_NO_GRANT])
            ),
        )
        return concat(bind_once(_words(clause), _ngrams), markers)

    def is_label(span: Column) -> Column:
        return ~span.rlike(_PROSE_WORD) | (size(_words(span)) <= 2)

    def featurize_sentence(sentence: Column) -> Column:
        grant_features = transform(
            split(sentence, _NEXT_LICENSE),
            lambda clause: featurize_clause(clause, array(clause)),
        )
        label_features = array(
            featurize_clause(
                sentence, F.filter(split(sentence, _LABEL_BREAK), is_label)
            )
        )
        return when(sentence.rlike(_GRANT), grant_features).otherwise(label_features)

    cleaned_sentences = transform(
        split(paragraph, _SENTENCE_END),
        lambda sentence: regexp_replace(sentence, _DENIAL, ""),
    )
    return flatten(transform(cleaned_sentences, featurize_sentence))


def _iter_template_examples() -> Iterator[tuple[str, int, bool]]:
    """Yield ``(text, class index, held out)``. Every fourth license of unknown family is held out from training."""
    for family, names in LICENSE_NAMES.items():
        yield from (
            (template.format(name), CLASSES.index(family), False)
            for name in names
            for template in GRANT_TEMPLATES
        )
        yield from (
            (template.format(names[0]), CLASSES.index(ORDINARY), False)
            for template in MENTION_TEMPLATES
        )
    for family, notices in LICENSE_NOTICES.items():
        yield from (
            (notice, CLASSES.index(family), False)
            for notice in notices
            for _ in range(4)
        )
    for i, name in enumerate(OTHER_LICENSE_NAMES):
        yield from (
            (template.format(name), CLASSES.index(UNKNOWN), i % 4 == 1)
            for template in GRANT_TEMPLATES
        )
    yield from (
        (sentence, CLASSES.index(ORDINARY), False)
        for sentence in HARD_NEGATIVES
        for _ in range(3)
    )


def _build_examples(spark: SparkSession) -> DataFrame:
    """Build ``(id, label, held_out, ngrams)`` rows for the template examples and their augmented variants.

    Most variants drop about 10% of the n-grams, and one is held out. The last variant is a negative example
    that keeps only a few unigrams, simulating incidental matches in ordinary text.
    """
    rows = [(i, *example) for i, example in enumerate(_iter_template_examples())]
    base_df = create_literal_df(
        spark, rows, number="int", text="string", label="int", unseen="boolean"
    )
    variants_df = base_df.select("*", bind_once(_words("text"), _ngrams).alias("whole"))
    variants_df = variants_df.withColumn(
        "variant", expr(f"explode(sequence(0, {_NUM_VARIANTS - 1}))")
    )
    hash_bucket = "pmod(xxhash64(ngram, number, variant), 10)"
    is_negative = f"variant = {_NUM_VARIANTS - 1}"
    keep_condition = f"IF({is_negative}, {hash_bucket} < 3 AND NOT contains(ngram, ' '), variant = 0 OR {hash_bucket} > 0)"
    return variants_df.selectExpr(
        f"number * {_NUM_VARIANTS} + variant AS id",
        f"IF({is_negative}, {CLASSES.index(ORDINARY)}, label) AS label",
        "unseen OR variant = 1 AS held_out",
        f"filter(whole, ngram -> {keep_condition}) AS ngrams",
    )


def _shares(parts: Column) -> Column:
    sum_expr = aggregate(parts, lit(0.0), lambda acc, x: acc + x)
    return bind_once(sum_expr, lambda total: transform(parts, lambda x: x / total))


def _probabilities(scores: Column, temperature: float | Column) -> Column:
    exp_scores = bind_once(
        array_max(scores),
        lambda max_score: transform(
            scores, lambda score: exp((score - max_score) / temperature)
        ),
    )
    return bind_once(exp_scores, _shares)


@dataclass(frozen=True)
class LicenseClassifier:
    """Linear license classifier. ``weights`` maps each template n-gram to one weight per class in ``CLASSES``."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    min_probability: float = 0.5
    min_similarity: float = 0.7

    @classmethod
    def train(
        cls, spark: SparkSession, false_accept_rate: float = 0.02
    ) -> LicenseClassifier:
        """Train on the built-in templates and calibrate on held-out examples.

        ``min_probability`` is set so that at most ``false_accept_rate`` of the held-out licenses of unknown
        family would be misclassified as a known family, even without template matching.
        """
        examples_df = materialize(_build_examples(spark), "license-examples").coalesce(
            1
        )
        train_df = examples_df.filter(~col("held_out"))
        vocabulary = sorted(
            row[0] for row in train_df.select(explode("ngrams")).distinct().collect()
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features", binary=True
        )
        lr = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        lr_model = lr.fit(vectorizer.transform(train_df))
        weights = dict(
            zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist())
        )
        model = cls(weights, lr_model.interceptVector.toArray().round(4).tolist())

        held_out_df = model._scores(examples_df.filter("held_out"), "id", "label")
        calibration_df = held_out_df.withColumn(
            "temperature", explode(lit(_TEMPERATURES))
        )
        calibration_df = calibration_df.withColumn(
            "probabilities", _probabilities(col("scores"), col("temperature"))
        )
        family_probabilities = F.slice("probabilities", -len(FAMILIES), len(FAMILIES))
        false_accept_probability = when(
            col("label") == CLASSES.index(UNKNOWN), array_max(family_probabilities)
        )
        metrics_df = calibration_df.groupBy("temperature").agg(
            expr("-avg(ln(probabilities[label] + 1e-12)) AS loss"),
            percentile(false_accept_probability, 1 - false_accept_rate).alias(
                "mistaken"
            ),
        )
        best = metrics_df.orderBy("loss", "temperature").first()
        return replace(
            model, temperature=best.temperature, min_probability=max(0.5, best.mistaken)
        )

    def _scores(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return class ``scores`` and in-vocabulary (``known``) n-grams for rows with any. Duplicates count once."""
        weights_df = create_literal_df(
            df.sparkSession,
            self.weights.items(),
            ngram="string",
            weights="array<double>",
        )
        vocab_with_markers = explode(
            array("ngram", concat(lit(_GRANTED), "ngram"), lit(_NO_GRANT))
        ).alias("ngram")
        # Only the sets of in-vocabulary n-grams are shuffled. The second groupBy needs no additional shuffle.
        ngrams_df = df.select(*keys, explode("ngrams").alias("ngram"))
        ngrams_df = ngrams_df.join(
            broadcast(weights_df.select(vocab_with_markers)), "ngram", "left_semi"
        )
        known_df = ngrams_df.groupBy(*keys).agg(
            sort_array(collect_set("ngram")).alias("known")
        )
        weighted_df = known_df.withColumn("ngram", explode("known")).join(
            broadcast(weights_df), "ngram"
        )
        logits = [
            bias + F.sum(col("weights")[i]) for i, bias in enumerate(self.intercepts)
        ]
        return weighted_df.groupBy(*keys, "known").agg(array(logits).alias("scores"))

    def _statements(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        paragraph = posexplode(split(text_col, _PARAGRAPH_BREAK)).alias(
            "paragraph", "text"
        )
        paragraphs_df = docs.select(_document_key(id_col, text_col), paragraph)
        tokenized_df = paragraphs_df.select(
            "*", with_pushdown_barrier(_words("text")).alias("words")
        )
        # Skip paragraphs with no vocabulary words: the intercepts alone would classify them as ordinary.
        vocab_words = sorted(
            {word for ngram in self.weights for word in ngram.split()}.difference(
                _STOP_WORDS
            )
        )
        tokenized_df = tokenized_df.filter(
            exists("words", lambda word: word.isin(vocab_words))
        )
        name_prefixes = sorted(
            {
                re.match("[a-z]+", name.lower())[0]
                for names in LICENSE_NAMES.values()
                for name in names
            }
        )
        has_name_prefix = exists("words", lambda word: word.isin(name_prefixes))
        clause_ngrams = when(
            has_name_prefix, _extract_clause_ngrams(col("text"))
        ).otherwise(array(_ngrams(col("words"))))
        clauses_df = tokenized_df.select(
            "document", "paragraph", posexplode(clause_ngrams).alias("clause", "ngrams")
        )
        return self._confirmed(
            self._scores(clauses_df, "document", "paragraph", "clause")
        )

    def _confirmed(self, scored_df: DataFrame) -> DataFrame:
        """Check scored clauses against the templates and return the best match per paragraph and family."""
        predicted = element_at(
            lit(CLASSES), array_position("scores", array_max("scores")).cast("int")
        )
        candidates_df = scored_df.withColumn(
            "predicted", with_pushdown_barrier(predicted)
        ).filter(col("predicted") != ORDINARY)
        candidates_df = candidates_df.withColumn(
            "probabilities",
            with_pushdown_barrier(_probabilities(col("scores"), self.temperature)),
        )
        template_rows = [
            (family, LICENSE_NAMES.get(family, []), LICENSE_NOTICES.get(family, []))
            for family in CLASSES
        ]
        column_types = {"names": "array<string>", "notices": "array<string>"}
        templates_df = create_literal_df(
            scored_df.sparkSession, template_rows, predicted="string", **column_types
        )
        templates_df = templates_df.withColumns(
            {
                c: transform(c, lambda text: bind_once(_words(text), _bigrams))
                for c in column_types
            }
        )

        def match_template(template: Column) -> Column:
            num_matched = size(array_intersect(template, "known"))
            similarity = num_matched / size(template)
            evidence = when(similarity >= self.min_similarity, num_matched).otherwise(0)
            return struct(evidence.alias("evidence"), similarity.alias("similarity"))

        family_templates = concat(transform("names", _mark_as_granted), "notices")
        best_match = with_pushdown_barrier(
            array_max(transform(family_templates, match_template))
        )
        matches_df = candidates_df.join(
            broadcast(templates_df), "predicted"
        ).withColumn("best", best_match)
        matches_df = matches_df.withColumns(
            {field: zeroifnull(f"best.{field}") for field in ("evidence", "similarity")}
        )
        matches_df = matches_df.withColumn(
            "probability", F.round(array_max("probabilities"), 6)
        )

        is_confirmed = (col("probability") >= self.min_probability) & (
            col("evidence") > 0
        )
        has_name_match = exists(
            "names", lambda name: match_template(name)["evidence"] > 0
        )
        is_mention_only = (col("evidence") == 0) & (
            has_name_match | array_contains("known", _NO_GRANT)
        )
        is_license = (
            col("probabilities")[CLASSES.index(ORDINARY)] < _MAX_ORDINARY_PROBABILITY
        ) & ~is_mention_only
        family = when(is_confirmed, col("predicted")).otherwise(UNKNOWN).alias("family")
        by_family = matches_df.filter(is_confirmed | is_license).groupBy(
            "document", "paragraph", family
        )
        best_df = by_family.agg(
            F.max(struct("evidence", "similarity", "probability", "predicted")).alias(
                "best"
            )
        )
        return best_df.select("document", "paragraph", "best.*", "family")

    def statements(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per paragraph and detected license family, deduplicating the input by id and text.

        The output columns are the id, the zero-based ``paragraph`` index, the ``predicted`` class, its ``probability``,
        the fraction of its best-matching template found in the paragraph (``similarity``), and the final ``family``.
        """
        statements_df = self._statements(docs, id_col, text_col)
        columns = "paragraph", "predicted", "probability", "similarity", "family"
        return statements_df.select(col("document.id").alias(id_col), *columns)

    def scan(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, its best ``license`` with ``probability`` and ``similarity``, and all ``families``.

        Confirmed families rank above ``unknown``, and grants above reserved rights. Ties are broken by the longest
        template match, then the earliest paragraph, then the name that sorts last. Texts with no license statement,
        including null or empty ones, get nulls and an empty ``families`` array. Texts are scanned in full and never
        shuffled. Ids may be null or duplicated, other columns are ignored, and empty input gives an empty result.
        """
        priority = (col("family") != UNKNOWN).alias("confirmed"), (
            col("family") != RESERVED
        ).alias("grants")
        rank_key = struct(
            *priority,
            "evidence",
            expr("-paragraph AS early"),
            "family",
            "probability",
            "similarity",
        )
        by_document = self._statements(docs, id_col, text_col).groupBy("document")
        summary_df = by_document.agg(
            F.max(rank_key).alias("best"),
            sort_array(collect_set("family")).alias("families"),
        )
        return (
            docs.select(_document_key(id_col, text_col))
            .join(materialize(summary_df, "licenses"), "document", "left")
            .select(
                col("document.id").alias(id_col),
                col("best.family").alias("license"),
                "best.probability",
                "best.similarity",
                coalesce("families", array()).alias("families"),
            )
        )


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")).alias(
        "document"
    )
