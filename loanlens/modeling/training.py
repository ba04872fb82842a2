"""Classifier training and scoring on the standard predictors."""

import logging
import math
from collections.abc import Mapping

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.vectors import positive_probability
from loanlens.modeling import binned_forest
from loanlens.modeling.encoding import (
    NUMERIC_PREDICTORS,
    build_encoder,
    profile_training_rows,
)
from loanlens.modeling.splits import SEED
from loanlens.schemas import TRANSACTIONS
from loanlens.workspace import (
    SUCCESS_MARKER,
    checkpoint,
    map_concurrently,
    find_paths,
    run_concurrently,
    write_text,
)

log = logging.getLogger(__name__)

REGRESSION = "LogisticRegression"
FOREST = "RandomForest"
BOOSTED_TREES = "GradientBoostedTrees"

BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Training rows per partition. Beyond the first few, partitions are added in steps, so that they fill whole executors.
MIN_PARTITION_ROWS = 5_000
MAX_PARTITION_ROWS = 125_000
PARTITION_STEP = 8

# Above this many training rows, random forests are trained on binned data.
LARGE_FIT_ROWS = 250_000

# Up to this vector size, converting to a dense vector is cheaper than a random forest's lookups in a sparse one.
MAX_DENSE_SLOTS = 1_000

# Spark config key that caps the number of training rows. If unset, all rows are used.
MAX_ROWS_CONFIG_KEY = "spark.loanlens.maxTrainingRows"


class FallbackModel(PipelineModel):
    """Model returned when the training set is empty. It scores every row at about 0.5."""


def forest() -> RandomForestClassifier:
    """Create the random forest used for the published scores."""
    return RandomForestClassifier(numTrees=100, maxDepth=6, seed=SEED)


def regression() -> LogisticRegression:
    """Create the unregularized logistic regression used as a benchmark."""
    return LogisticRegression(maxIter=100, regParam=0.0)


def boosted_trees() -> GBTClassifier:
    """Create the gradient-boosted challenger to the random forest."""
    return GBTClassifier(maxIter=20, maxDepth=5, seed=SEED)


def decision_tree() -> DecisionTreeClassifier:
    """Create a decision tree as a fast, interpretable baseline."""
    return DecisionTreeClassifier(maxDepth=5, seed=SEED)


def standard_classifiers() -> dict[str, Estimator]:
    """Return the two classifiers compared in every run, keyed by name."""
    return {REGRESSION: regression(), FOREST: forest()}


def standard_candidates() -> dict[str, Estimator]:
    """Return random forests of three depths and the benchmark regression, keyed by name."""
    return {f"forest_{depth}": forest().setMaxDepth(depth) for depth in (4, 6, 8)} | {
        "regression": regression()
    }


def fit_models(
    train: DataFrame,
    classifiers: Mapping[str, Estimator],
    label: str = "label",
    max_training_rows: int | None = None,
) -> dict[str, PipelineModel]:
    """Fit each classifier with a shared encoder. ``train`` is read several times, so it should be materialized.

    The rows are hash-partitioned and sorted by key. Random forest bootstrap samples depend on row order, so this
    makes training deterministic, both across clusters and when a lost partition is recomputed.
    An empty training set logs a warning and yields a ``FallbackModel`` for each classifier. Above ``LARGE_FIT_ROWS``,
    forests are trained by ``binned_forest``, which is also deterministic and needs no sorting.

    If ``max_training_rows`` is set, or failing that ``MAX_ROWS_CONFIG_KEY``, larger training sets are downsampled by
    key hash to about that many rows. The encoder is still fitted on all rows.
    """
    spark = train.sparkSession
    profile = profile_training_rows(train)
    encoder = build_encoder(profile, train)
    key_columns = TRANSACTIONS.key
    row_count = min(
        profile.row_count,
        max_training_rows or int(spark.conf.get(MAX_ROWS_CONFIG_KEY, "0")) or math.inf,
    )
    if row_count < profile.row_count:
        train = train.where(
            F.pmod(F.xxhash64(*key_columns), profile.row_count) < row_count
        )

    is_large = row_count > LARGE_FIT_ROWS
    binned_classifiers = {
        name: clf
        for name, clf in classifiers.items()
        if is_large and binned_forest.can_grow(clf)
    }
    spark_ml_names = [name for name in classifiers if name not in binned_classifiers]

    indexed = encoder.transform(train) if binned_classifiers else None
    if not spark_ml_names:
        encoded = None
    elif row_count:
        ordered = train.repartition(
            _num_partitions(row_count), *key_columns
        ).sortWithinPartitions(*key_columns)
        # Each classifier caches its own form of the data. Truncating the lineage lets its many short tasks start faster.
        encoded = checkpoint(
            encoder.transform(ordered).selectExpr(
                "features", f"double({label}) AS label"
            )
        )
    else:
        log.warning("there are no training rows, so the scores say nothing")
        encoded = _build_placeholder_rows(spark)

    def fit_binned() -> dict[str, Model]:
        return (
            binned_forest.fit_binned_forests(
                binned_classifiers,
                indexed,
                row_count,
                key_columns,
                label,
                *profile.inputs,
            )
            if binned_classifiers
            else {}
        )

    def fit_spark_ml(name: str) -> Model:
        return _fit(classifiers[name], encoded, fits_in_memory(spark, row_count))

    binned_models, spark_ml_models = run_concurrently(
        spark, fit_binned, lambda: map_concurrently(spark, fit_spark_ml, spark_ml_names)
    )
    models = binned_models | dict(zip(spark_ml_names, spark_ml_models))
    model_class = PipelineModel if row_count else FallbackModel
    return {name: model_class([*encoder.stages, models[name]]) for name in classifiers}


def fit_model(
    train: DataFrame, classifier: Estimator, label: str = "label"
) -> PipelineModel:
    """Fit a single classifier. See ``fit_models``."""
    return fit_models(train, {"model": classifier}, label)["model"]


def fits_in_memory(spark: SparkSession, row_count: int) -> bool:
    """Return whether there is at most one training partition per core, so that cached data will not spill."""
    return row_count <= MAX_PARTITION_ROWS * spark.sparkContext.defaultParallelism


def has_small_cache_footprint(classifier: Estimator) -> bool:
    """Return whether a large fit caches little more than the predictors. Spark ML's built-in forests cache far more."""
    return isinstance(classifier, LogisticRegression) or binned_forest.can_grow(
        classifier
    )


def with_score(
    model: PipelineModel, df: DataFrame, name: str = "risk_score"
) -> DataFrame:
    """Add the predicted probability of the positive class to each feature row."""
    *encoder_stages, classifier = model.stages
    encoded = PipelineModel(encoder_stages).transform(df)
    if (
        isinstance(classifier, RandomForestClassificationModel)
        and classifier.numFeatures <= MAX_DENSE_SLOTS
    ):
        features_column = classifier.getFeaturesCol()
        encoded = encoded.withColumn(
            features_column, array_to_vector(vector_to_array(F.col(features_column)))
        )
    return classifier.transform(encoded).select(
        *df.columns, positive_probability().alias(name)
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its categories and imputation values. Only a ``FallbackModel`` may not overwrite a model."""
    spark = SparkSession.active()
    if isinstance(model, FallbackModel) and find_paths(spark, f"{path}/metadata"):
        raise ValueError(
            f"a model without training rows must not replace the one in {path}"
        )
    model.write().overwrite().save(path)
    write_text(spark, f"{path}/{SUCCESS_MARKER}")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``save_model`` has finished writing a model to ``path``."""
    return bool(find_paths(spark, f"{path}/{SUCCESS_MARKER}"))


def load_model(path: str) -> PipelineModel:
    """Load a saved model for use in ``with_score``."""
    return PipelineModel.load(path)


def _fit(classifier: Estimator, encoded: DataFrame, in_memory: bool) -> Model:
    """Fit with binary label metadata, so the model outputs a probability for label 1 even if no training row had it.

    Logistic regression is exempt: given two-class metadata and all-zero labels, Spark's predicts 1 for every row.
    """
    if isinstance(classifier, LogisticRegression):
        return classifier.fit(encoded)
    if in_memory and isinstance(classifier, RandomForestClassifier):
        # This gives the same forest without traversing every tree on every pass, but is slower once the cache spills.
        classifier = classifier.copy({classifier.cacheNodeIds: True})
    return classifier.fit(encoded.withMetadata("label", BINARY_LABEL_METADATA))


def _build_placeholder_rows(spark: SparkSession) -> DataFrame:
    """Build one encoded row per class with identical features, since Spark cannot fit on an empty dataset."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(NUMERIC_PREDICTORS)))
    return spark.range(2, numPartitions=1).select(
        zero_vector.alias("features"), F.col("id").cast("double").alias("label")
    )


def _num_partitions(row_count: int) -> int:
    """Derive the partition count from the row count alone, independent of cluster size."""
    stepped_partitions = PARTITION_STEP * math.ceil(
        row_count / (PARTITION_STEP * MAX_PARTITION_ROWS)
    )
    return min(stepped_partitions, math.ceil(row_count / MIN_PARTITION_ROWS))
