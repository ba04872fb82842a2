"""Queries that prepare data for, train, evaluate and explain models of the high-risk label.

The label is derived from the same recent periods as two of the predictors (target leakage). The scores therefore
describe a facility's current risk, and their AUC does not measure forecasting ability. For that, see ``forecasts``.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.credit import flag
from loanlens.functions.vectors import positive_probability
from loanlens.modeling import encoding, explain, training
from loanlens.modeling.evaluation import Holdout, choose_model, cross_validate
from loanlens.modeling.splits import held_out_rows, training_rows
from loanlens.operators.features import with_proxy_label
from loanlens.operators.metrics import evidence_table, separation_by_predictor
from loanlens.operators.reports import SCORE_COLUMNS
from loanlens.plans.common import OutputWriter, label_and_split, load_features
from loanlens.workspace import stage

# Floating-point error can make means of equal ratios differ. Round to this precision so they rank as ties.
MEAN_DECIMALS = 9


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign facilities to a roughly 75/25 train/test split that is deterministic across runs and clusters."""
    return label_and_split(load_features(spark, data_dir)).select(
        "facility_id", "borrower_id", "split_bucket", "split"
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical predictor by training frequency, reserving one index for unseen values."""
    return encoding.category_index(label_and_split(load_features(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero slots of each facility's feature vector (three one-hot blocks, then ten imputed numerics)."""
    return encoding.non_zero_slots(_load_model_dataset(spark, data_dir))


def one_hot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's active slot in each one-hot block. Null and unseen categories have no active slot."""
    return assemble_features(spark, data_dir).where(
        F.col("predictor").isin(*encoding.CATEGORICAL_PREDICTORS)
    )


def predictor_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate AUC and KS for each numeric predictor to detect weak predictors and target leakage."""
    return separation_by_predictor(
        _load_ranking_features(spark, data_dir), encoding.NUMERIC_PREDICTORS
    ).selectExpr(
        "predictor",
        "positives + negatives AS used_rows",
        "unscored AS missing_rows",
        "auc",
        "ks",
    )


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per decile of each numeric predictor, which also reveals non-monotonic effects."""
    return evidence_table(
        _load_ranking_features(spark, data_dir), encoding.NUMERIC_PREDICTORS
    )


def held_out_predictions(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Fit a classifier (a decision tree by default) on the training set and score the held-out facilities."""
    dataset_df = _load_model_dataset(spark, data_dir)
    model = training.fit_model(
        training_rows(dataset_df), classifier or training.decision_tree()
    )
    prediction = flag(F.col("risk_score") > 0.5).alias("prediction")
    return training.with_score(model, held_out_rows(dataset_df)).select(
        "facility_id", "label", "risk_score", prediction
    )


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision tree's class probabilities per facility. The positive-class probability is the risk score."""
    dataset_df = _load_model_dataset(spark, data_dir)
    predictions_df = training.fit_model(
        training_rows(dataset_df), training.decision_tree()
    ).transform(dataset_df)
    negative_prob = vector_to_array(F.col("probability"))[0].alias("sound_probability")
    return predictions_df.select(
        "facility_id",
        "split",
        "label",
        negative_prob,
        positive_probability().alias("risk_score"),
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline logistic regression's score and prediction for each held-out facility."""
    return held_out_predictions(spark, data_dir, training.regression())


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's score and prediction for each held-out facility without writing output."""
    return held_out_predictions(spark, data_dir, training.forest())


def score_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the random forest and write its scores for the held-out facilities, partitioned by risk tier."""
    dataset_df = _load_model_dataset(spark, data_dir)
    model = training.fit_model(training_rows(dataset_df), training.forest())
    return OutputWriter(spark, output_dir).scores(
        training.with_score(model, held_out_rows(dataset_df)).select(*SCORE_COLUMNS)
    )


def score_whole_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the random forest, then score every facility with the reloaded model and write the scores."""
    dataset_df = _load_model_dataset(spark, data_dir)
    writer = OutputWriter(spark, output_dir)
    training.save_model(
        training.fit_model(training_rows(dataset_df), training.forest()),
        writer.path("model"),
    )
    scored_df = training.with_score(
        training.load_model(writer.path("model")), dataset_df
    )
    return writer.scores(scored_df.select(*SCORE_COLUMNS, "split"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare AUC and KS of the logistic regression and the random forest on the same train/test split."""
    return Holdout.fit(
        _load_model_dataset(spark, data_dir), training.standard_classifiers()
    ).metrics()


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    classifier: Estimator | None = None,
    name: str | None = None,
) -> DataFrame:
    """Compute AUC and KS of a probabilistic classifier (default: boosted trees) on the standard split and predictors."""
    if classifier is None:
        classifier = training.boosted_trees()
        name = name or training.BOOSTED_TREES
    return Holdout.fit(
        _load_model_dataset(spark, data_dir),
        {name or type(classifier).__name__: classifier},
    ).metrics()


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and KS of the logistic regression and the random forest over four folds grouped by borrower."""
    return cross_validate(
        with_proxy_label(load_features(spark, data_dir)),
        training.standard_classifiers(),
    )


def select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Select the best candidate classifier on a validation set, then refit, test and save it."""
    report_df, best_model = choose_model(
        _load_model_dataset(spark, data_dir),
        candidates or training.standard_candidates(),
    )
    training.save_model(best_model, OutputWriter(spark, output_dir).path("model"))
    return report_df


def predictor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importances, which show how much it relies on the leaky predictors."""
    model = training.fit_model(
        training_rows(_load_model_dataset(spark, data_dir)), training.forest()
    )
    return explain.importance(spark, model)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason codes for credit review: the three predictors that most raise each facility's random forest score."""
    dataset_df = _load_model_dataset(spark, data_dir)
    return explain.top_reasons(
        training.fit_model(training_rows(dataset_df), training.forest()), dataset_df
    )


def _load_ranking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    avg_ratio_col = "payment_ratio_trailing3_avg"
    return with_proxy_label(
        load_features(spark, data_dir).withColumn(
            avg_ratio_col, F.round(avg_ratio_col, MEAN_DECIMALS)
        )
    )


def _load_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labelled, split features so that each training pass does not recompute them from raw history."""
    return stage(label_and_split(load_features(spark, data_dir)))
