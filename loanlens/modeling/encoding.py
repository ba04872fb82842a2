"""Feature vector encoding: one one-hot block per categorical column, followed by the numeric columns.

The encoder is fitted on training rows only. It consists of built-in Spark ML stages, so it is saved and loaded
together with the downstream model.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.modeling.splits import TEST, TRAIN, training_rows
from loanlens.operators.joins import left_join_salted
from loanlens.operators.running import running_totals
from loanlens.workspace import run_concurrently

# The predictors, in feature vector order.
CATEGORICAL_PREDICTORS = ("risk_tier", "industry", "facility_type")
NUMERIC_PREDICTORS = (
    "years_in_business",
    "annual_revenue",
    "credit_limit",
    "interest_rate",
    "collateral_value",
    "outstanding_exposure",
    "vintage_months",
    "utilization_ratio",
    "payment_ratio_trailing3_avg",
    "dpd_max_trailing6",
)
PREDICTORS = CATEGORICAL_PREDICTORS + NUMERIC_PREDICTORS

# Config key and default for the category limit. Categories are stored in the model, which is sent to every task.
MAX_CATEGORIES_SETTING = "spark.loanlens.maxCategories"
MAX_CATEGORIES = 100_000


class TrainingProfile(NamedTuple):
    """Fitted encoder statistics: each column's categories, most frequent first, and the means used for imputation."""

    row_count: int
    categories: dict[str, list[str]]
    means: dict[str, float]

    @property
    def inputs(self) -> tuple[dict[str, int], list[str]]:
        """The vector's source columns: category indexes with their one-hot widths, and imputed numeric columns."""
        widths = {
            f"{column}_index": len(values) for column, values in self.categories.items()
        }
        return widths, [f"{column}_filled" for column in self.means]


def category_index(split_df: DataFrame) -> DataFrame:
    """Return every category in the train or test split, with its row counts and encoder index.

    Training values are indexed from 0 by descending frequency, then by value. Null and unseen values share the next.
    """
    counts_df = (
        _unpivot_categories(split_df, "split")
        .groupBy("column_name", "category")
        .agg(
            *[
                F.count_if(F.col("split") == split).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            ]
        )
        .withColumn(
            "known", (F.isnotnull("category") & (F.col("train_rows") > 0)).cast("int")
        )
    )
    index = F.when(F.col("known") == 1, F.col("running_known") - 1).otherwise(
        F.col("total_known")
    )
    return running_totals(
        counts_df, ["column_name"], [F.desc("train_rows"), "category"], ["known"]
    ).select(
        "column_name",
        "category",
        index.cast("int").alias("category_index"),
        "train_rows",
        "test_rows",
    )


def profile_training_rows(train: DataFrame) -> TrainingProfile:
    """Compute category frequencies and numeric means. The two jobs read different columns and run concurrently."""
    categories, (row_count, means) = run_concurrently(
        train.sparkSession,
        lambda: _training_categories(train),
        lambda: _count_and_means(train),
    )
    return TrainingProfile(row_count, categories, means)


def fit_encoder(train: DataFrame) -> PipelineModel:
    """Fit an encoder that adds the ``features`` vector column.

    Null or unseen categories are encoded as all zeros. Null or non-finite numbers are imputed with the training mean of
    the column's finite values, or 0 if it has none. No rows are dropped, and numeric columns are not scaled.
    """
    return build_encoder(profile_training_rows(train), train)


def build_encoder(profile: TrainingProfile, train: DataFrame) -> PipelineModel:
    """Build the same encoder as ``fit_encoder`` from a precomputed profile. Only the schema of ``train`` is used."""
    categories = profile.categories
    # Slots are named after their categories and names must not be empty, so prefix them with the column name.
    name_exprs = [
        f"concat('{column}=', {column}) AS {column}_name" for column in categories
    ]
    impute_exprs = [
        f"{_filled(column, mean)} AS {column}_filled"
        for column, mean in profile.means.items()
    ]
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(name_exprs + impute_exprs)} FROM __THIS__"
        )
    ]

    for column, values in categories.items():
        labels = [f"{column}={value}" for value in values]
        stages.append(
            StringIndexerModel.from_labels(
                labels, f"{column}_name", f"{column}_index", handleInvalid="keep"
            )
        )

    one_hot_cols = [f"{column}_block" for column in categories]
    if one_hot_cols:
        one_hot = OneHotEncoder(
            inputCols=[f"{column}_index" for column in categories],
            outputCols=one_hot_cols,
        )
        stages.append(one_hot.fit(PipelineModel(stages).transform(train)))

    numeric_cols = [f"{column}_filled" for column in NUMERIC_PREDICTORS]
    return PipelineModel(
        [
            *stages,
            VectorAssembler(
                inputCols=one_hot_cols + numeric_cols, outputCol="features"
            ),
        ]
    )


def slot_predictors(model: PipelineModel) -> list[str]:
    """Return the source column of each feature slot, given an encoder or a pipeline that starts with one."""
    one_hot_slots = [
        stage.getInputCol().removesuffix("_name")
        for stage in model.stages
        if isinstance(stage, StringIndexerModel)
        for _ in stage.labelsArray[0]
    ]
    return [*one_hot_slots, *NUMERIC_PREDICTORS]


def non_zero_slots(split_df: DataFrame) -> DataFrame:
    """Return the feature vectors in long format: one row per facility and non-zero slot, with its ``predictor``.

    Categories are looked up with a join, so their cardinality is unlimited. ``split_df`` should be materialized.
    """
    known_df = category_index(split_df).where("category IS NOT NULL AND train_rows > 0")
    widths, (_, means) = run_concurrently(
        split_df.sparkSession,
        lambda: dict(known_df.groupBy("column_name").count().collect()),
        lambda: _count_and_means(training_rows(split_df)),
    )
    *block_starts, numeric_start = accumulate(
        (widths.get(column, 0) for column in CATEGORICAL_PREDICTORS), initial=0
    )

    join_key = F.concat_ws("=", "column_name", "category").alias("name")
    starts = [
        F.when(F.col("column_name") == column, start)
        for column, start in zip(CATEGORICAL_PREDICTORS, block_starts)
    ]
    slots_df = known_df.select(
        join_key, (F.coalesce(*starts) + F.col("category_index")).alias("slot")
    )
    categories_df = _unpivot_categories(split_df, "facility_id").where(
        "category IS NOT NULL"
    )
    keyed_df = categories_df.select("facility_id", "column_name", join_key)
    one_hot_df = left_join_salted(
        keyed_df, slots_df, "name", spread_by=["facility_id"]
    ).where("slot IS NOT NULL")

    struct_exprs = [
        f"named_struct('slot', {slot}, 'predictor', '{column}', 'value', {_filled(column, mean)})"
        for slot, (column, mean) in enumerate(means.items(), numeric_start)
    ]
    numeric_df = split_df.selectExpr(
        "facility_id", f"inline(array({', '.join(struct_exprs)}))"
    ).where("value != 0")
    return numeric_df.union(
        one_hot_df.select("facility_id", "slot", "column_name", F.lit(1.0))
    )


def _count_and_means(train: DataFrame) -> tuple[int, dict[str, float]]:
    finite_means = [
        f"coalesce(avg({_finite_or(column, 'null')}), 0)"
        for column in NUMERIC_PREDICTORS
    ]
    row_count, *means = train.selectExpr("count(*)", *finite_means).first()
    return row_count, dict(zip(NUMERIC_PREDICTORS, means))


def _filled(column: str, mean: float) -> str:
    return _finite_or(column, f"double('{mean!r}')")


def _finite_or(column: str, fallback: str) -> str:
    return f"if(abs(double({column})) < double('inf'), double({column}), {fallback})"


def _unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.unpivot(
        list(id_cols), list(CATEGORICAL_PREDICTORS), "column_name", "category"
    )


def _training_categories(train: DataFrame) -> dict[str, list[str]]:
    """Return each categorical column's distinct values, most frequent first. All-null columns are omitted."""
    counts_df = (
        _unpivot_categories(train).dropna().groupBy("column_name", "category").count()
    )
    limit = int(
        train.sparkSession.conf.get(MAX_CATEGORIES_SETTING, str(MAX_CATEGORIES))
    )
    rows = counts_df.orderBy(F.desc("count"), "category").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"over {limit} categories are too many for one slot each; raise {MAX_CATEGORIES_SETTING}"
        )
    categories = {column: [] for column in CATEGORICAL_PREDICTORS}
    for row in rows:
        categories[row.column_name].append(row.category)
    return {column: values for column, values in categories.items() if values}
