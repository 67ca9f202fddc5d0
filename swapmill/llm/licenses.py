"""Detect license notices with a trained paragraph classifier, using only DataFrame functions.

A paragraph's features are the unigrams and bigrams it shares with known notices. Multinomial logistic
regression assigns it a license family or the ``unknown`` class, with probabilities calibrated on
held-out paragraphs. A prediction is confirmed only if the paragraph also contains most of one of that
family's templates. Spark MLlib is used only for training, on a bounded number of rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapmill.functions.columns import with_pushdown_barrier
from swapmill.llm import license_notices
from swapmill.llm.license_notices import UNKNOWN_LICENSE
from swapmill.llm.runtime import checkpoint
from swapmill.session import configure_session

# A newline ends a paragraph after a sentence or at a blank line; other newlines are line wrapping.
_PARAGRAPH_BREAK = r"\n(?<=[.!?\n]\r?\n)"

# Stop words are removed before bigrams are built, so bigrams can span them.
_STOP_WORDS = "a an and are as at be by for from has in is it of on or that the this to was with".split()

# Calibration grid: a temperature for all logits and an offset for the unknown class logit.
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated ``intercepts`` and per-feature ``weights``, each with one value per entry in ``families``.

    The first family is ``unknown``. Model size depends only on the known notices, not on the corpus.
    """

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]


def scan_licenses(
    documents: DataFrame,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
    max_background_paragraphs: int = 2000,
) -> DataFrame:
    """Return the best ``license`` (or ``unknown``), all ``licenses`` and the evidence for each ``doc_id``.

    A notice is confirmed if its predicted family has at least ``min_probability`` and it contains at
    least a ``min_similarity`` fraction of a template. ``paragraph`` (zero-based), ``probability`` and
    ``similarity`` describe the best notice, with ties going to the earliest; ``n_unconfirmed`` counts
    predictions below either threshold. The model is trained on the known notices plus at most
    ``max_background_paragraphs`` corpus paragraphs, then applied to all paragraphs without truncation.

    Null or empty texts are ``unknown``. Rows with the same id, including null, count as one document.
    """
    spark = configure_session(documents.sparkSession)
    paragraphs = checkpoint(extract_candidate_paragraphs(documents))
    model = train_model(spark, paragraphs, max_background_paragraphs)
    predictions = classify(paragraphs, model).where(F.col("family") != UNKNOWN_LICENSE)
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    notices = predictions.withColumn("confirmed", is_confirmed).unionByName(
        documents.select("doc_id"), True
    )
    evidence_sql = (
        "struct(similarity, probability, -paragraph AS earliness, paragraph, family)"
    )
    doc_licenses = notices.groupBy("doc_id").agg(
        F.expr(f"max(IF(confirmed, {evidence_sql}, NULL)) AS best"),
        F.expr("sort_array(collect_set(IF(confirmed, family, NULL))) AS licenses"),
        F.expr("count_if(NOT confirmed) AS n_unconfirmed"),
    )
    return doc_licenses.select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN_LICENSE)).alias("license"),
        "licenses",
        "best.paragraph",
        "best.probability",
        "best.similarity",
        "n_unconfirmed",
    )


def extract_candidate_paragraphs(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``paragraph`` and ``features`` for paragraphs with two or more vocabulary words.

    Every template has at least two distinct words, so no other paragraph could be confirmed.
    """
    vocabulary = _build_vocabulary(documents.sparkSession)
    exploded_paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "content"
    )
    tokenized = with_pushdown_barrier(
        documents.select("doc_id", exploded_paragraphs), words=_split_words("content")
    )
    known_words_sql = _filter_allowed_sql(
        "words", [feature for feature in vocabulary if " " not in feature]
    )
    candidates = tokenized.where(f"size(array_distinct({known_words_sql})) >= 2")
    return _with_features(candidates, vocabulary).select(
        "doc_id", "paragraph", "features"
    )


def train_model(
    spark: SparkSession, paragraphs: DataFrame, max_background_paragraphs: int
) -> LicenseModel:
    """Train on 80% of the labelled paragraphs and calibrate on the held-out 20%.

    Up to ``max_background_paragraphs`` corpus ``paragraphs`` that share no bigram with any notice are
    added to the unknown class, so the model learns which words this corpus uses in other contexts.
    """
    vocabulary = _build_vocabulary(spark)
    families = [
        UNKNOWN_LICENSE,
        *sorted({family for family, _ in license_notices.build_templates()}),
    ]
    synthetic = _with_features(
        _create_notices_df(spark, license_notices.generate_labelled_paragraphs()),
        vocabulary,
    )
    unigram_only = paragraphs.where(
        "NOT exists(features, feature -> contains(feature, ' '))"
    )
    background = unigram_only.selectExpr(
        f"'{UNKNOWN_LICENSE}' AS family",
        "features",
        "xxhash64(doc_id, paragraph) AS lot",
    )
    examples = checkpoint(
        synthetic.selectExpr("family", "features", "xxhash64(content) AS lot")
        .union(background.orderBy("lot", "features").limit(max_background_paragraphs))
        .distinct()
        .withColumn("label", F.array_position(F.lit(families), F.col("family")) - 1)
        .repartition(1)
        .sortWithinPartitions("lot", "label", "features")
    )
    is_held_out = F.pmod("lot", F.lit(5)) == 0
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "features", "vector", binary=True
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        maxIter=30,
        regParam=1e-4,
        standardization=False,
    )
    lr_model = estimator.fit(vectorizer.transform(examples.where(~is_held_out)))
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    model = LicenseModel(families, lr_model.interceptVector.toArray().tolist(), weights)
    return _calibrate(model, examples.where(is_held_out))


def classify(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each distinct paragraph with its predicted ``family``, ``probability`` and ``similarity``.

    ``similarity`` is the highest containment of that family's templates in the paragraph, or null if unknown.
    """
    spark = paragraphs.sparkSession
    templates_by_family = (
        _create_templates_df(spark)
        .groupBy("family")
        .agg(F.collect_list("features").alias("templates"))
    )
    argmax = F.expr("int(array_position(logits, array_max(logits)))")
    predictions = _with_logits(paragraphs, model).withColumns(
        {
            "family": F.element_at(F.lit(model.families), argmax),
            "probability": F.exp(F.array_max("logits") - _log_sum_exp(F.col("logits"))),
        }
    )
    containments_sql = "transform(templates, known -> size(array_intersect(known, features)) / size(known))"
    joined = predictions.join(F.broadcast(templates_by_family), "family", "left")
    return joined.selectExpr(
        *paragraphs.columns,
        "family",
        "probability",
        f"array_max({containments_sql}) AS similarity",
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Rescale the model by the temperature and unknown-class offset that minimize log loss."""
    grid_sql = ", ".join(
        f"struct({temperature}D AS temperature, {offset}D AS shift)"
        for temperature, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    )
    grid_logits = _with_logits(examples, model).selectExpr(
        "label", "logits", f"inline(array({grid_sql}))"
    )
    scaled_logits = F.expr(
        "transform(logits, (logit, place) -> logit / temperature + IF(place = 0, shift, 0))"
    )
    loss = _log_sum_exp(F.col("scaled")) - F.expr("scaled[int(label)]")
    by_params = with_pushdown_barrier(grid_logits, scaled=scaled_logits).groupBy(
        "temperature", "shift"
    )
    temperature, shift, _ = (
        by_params.agg(F.avg(loss).alias("loss")).orderBy("loss").first()
    )
    intercepts = [value / temperature for value in model.intercepts]
    intercepts[0] += shift
    weights = {
        feature: [value / temperature for value in row]
        for feature, row in model.weights.items()
    }
    return LicenseModel(model.families, intercepts, weights)


def _with_logits(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Deduplicate rows and add ``logits``: the intercepts plus the summed weights of their ``features``."""
    spark = df.sparkSession
    weights = _create_constant_df(
        spark, model.weights.items(), feature="string", weights="array<double>"
    )
    exploded = df.distinct().withColumn("feature", F.explode_outer("features"))
    logit_exprs = (
        f"coalesce(sum(weights[{index}]), 0) + double('{intercept!r}')"
        for index, intercept in enumerate(model.intercepts)
    )
    weighted = exploded.join(F.broadcast(weights), "feature", "left")
    return weighted.groupBy(*df.columns).agg(
        F.expr(f"array({', '.join(logit_exprs)}) AS logits")
    )


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
    )


def _split_words(column_name: str) -> Column:
    return F.split(F.lower(column_name), r"[^\p{L}\p{N}]+")


def _filter_allowed_sql(array_sql: str, allowed: Iterable[str]) -> str:
    """Build SQL that filters an array to the ``allowed`` values, which must be plain words."""
    return f"filter({array_sql}, value -> value IN ({', '.join(map(repr, allowed))}))"


def _with_features(
    tokenized: DataFrame, vocabulary: list[str] | None = None
) -> DataFrame:
    """Add the distinct unigrams and bigrams of non-stop ``words``, restricted to ``vocabulary`` if given."""
    stop_words_sql = ", ".join(map(repr, ["", *_STOP_WORDS]))
    filtered = with_pushdown_barrier(
        tokenized,
        telling=F.expr(f"filter(words, word -> word NOT IN ({stop_words_sql}))"),
    )
    bigrams_sql = "array_compact(transform(telling, (word, place) -> word || ' ' || get(telling, place + 1)))"
    ngrams_sql = f"concat(telling, {bigrams_sql})"
    features_sql = (
        ngrams_sql
        if vocabulary is None
        else _filter_allowed_sql(ngrams_sql, vocabulary)
    )
    return filtered.withColumn("features", F.array_distinct(F.expr(features_sql)))


def _create_templates_df(spark: SparkSession) -> DataFrame:
    return _with_features(_create_notices_df(spark, license_notices.build_templates()))


def _build_vocabulary(spark: SparkSession) -> list[str]:
    """Return the sorted, distinct template features (a few hundred in total)."""
    distinct_features = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("features")))
    )
    return _create_templates_df(spark).agg(distinct_features).first()[0]


def _create_notices_df(
    spark: SparkSession, labelled_texts: Iterable[tuple[str, str]]
) -> DataFrame:
    notices = _create_constant_df(
        spark, labelled_texts, family="string", content="string"
    )
    return notices.withColumn("words", _split_words("content"))


def _create_constant_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a DataFrame of up to a few thousand rows, embedded in the query plan as a single literal."""
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
