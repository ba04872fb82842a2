"""Random forest explanations: global feature importance and per-prediction feature contributions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.vectors import positive_probability
from loanlens.modeling.encoding import PREDICTORS, slot_predictors
from loanlens.operators.frames import create_literal_df
from loanlens.workspace import new_scratch_path

DEFAULT_NUM_REASONS = 3


def importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each predictor's normalized Gini importance and rank. One-hot slots are summed per predictor."""
    importances = dict.fromkeys(PREDICTORS, 0.0)
    for predictor, slot_importance in zip(
        slot_predictors(model), model.stages[-1].featureImportances.toArray()
    ):
        importances[predictor] += float(slot_importance)
    ranked = sorted(
        importances, key=lambda predictor: (-importances[predictor], predictor)
    )
    ranks = {name: rank for rank, name in enumerate(ranked, 1)}
    rows = [
        {
            "predictor": name,
            "importance": importances[name],
            "importance_rank": ranks[name],
        }
        for name in ranked
    ]
    return create_literal_df(spark, rows)


def with_contributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk_score``, the forest's ``base_score``, and a ``contributions`` array aligned with ``PREDICTORS``.

    Each split on a decision path changes the positive rate, and the change is attributed to the split's predictor
    (Palczewska et al., 2013). The base score and contributions sum to the risk score. Contributions depend only on the
    leaf, so Spark predicts each row's leaves and a vectorized UDF sums their entries in a per-leaf lookup table.
    """
    *encoder_stages, forest = model.stages
    base_score, leaf_tables = _compute_leaf_contributions(
        df.sparkSession, forest, slot_predictors(model)
    )

    @F.arrow_udf("array<double>")
    def sum_contributions(leaves: pa.Array) -> pa.Array:
        leaves_by_tree = (
            leaves.flatten().to_numpy().astype(np.intp).reshape(-1, len(leaf_tables)).T
        )
        totals = sum(
            table[leaf_ids] for table, leaf_ids in zip(leaf_tables, leaves_by_tree)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, totals.size + 1, totals.shape[1]), totals.ravel()
        )

    scored_df = PipelineModel(
        [*encoder_stages, forest.copy({forest.leafCol: "leaves"})]
    ).transform(df)
    return scored_df.select(
        *df.columns,
        positive_probability().alias("risk_score"),
        F.lit(base_score).alias("base_score"),
        sum_contributions(vector_to_array(F.col("leaves"), "float32")).alias(
            "contributions"
        ),
    )


def top_reasons(
    model: PipelineModel, df: DataFrame, n_reasons: int = DEFAULT_NUM_REASONS
) -> DataFrame:
    """Return each facility's top contributing predictors and their values. Ties are broken by predictor name.

    A low-risk facility may have fewer than ``n_reasons`` positive contributions; the rest have ``raises_score`` false.
    """
    candidates = [
        F.struct(
            (-F.col("contributions")[position]).alias("order"),
            F.lit(predictor).alias("predictor"),
            F.col(predictor).cast("string").alias("predictor_value"),
            F.col("contributions")[position].alias("contribution"),
        )
        for position, predictor in enumerate(PREDICTORS)
    ]
    reasons = F.posexplode(
        F.slice(F.sort_array(F.array(*candidates)), 1, n_reasons)
    ).alias("position", "reason")
    return (
        with_contributions(model, df)
        .select("borrower_id", "facility_id", "risk_score", "base_score", reasons)
        .select(
            "borrower_id",
            "facility_id",
            "risk_score",
            "base_score",
            (F.col("position") + 1).alias("reason_rank"),
            "reason.predictor",
            "reason.predictor_value",
            "reason.contribution",
            (F.col("reason.contribution") > 0).alias("raises_score"),
        )
    )


def _compute_leaf_contributions(
    spark: SparkSession, forest: RandomForestClassificationModel, slots: list[str]
) -> tuple[float, list[np.ndarray]]:
    """Return the mean root score and, per tree, a leaf-by-predictor matrix of contributions to the forest's score.

    Saving the model is Spark's public way to access its nodes. The node count is bounded by the tree count and depth.
    """
    path = new_scratch_path(spark, "forest")
    forest.save(path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }
    trees = range(forest.getNumTrees)

    def positive_rate(node: Row) -> float:
        return node.impurityStats[1] / (sum(node.impurityStats) or 1.0)

    def iter_leaves(
        tree: int, node: Row, contributions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each leaf's contributions in preorder, matching Spark's leaf indexes."""
        if node.leftChild < 0:
            yield contributions
            return
        for child in (nodes[tree, node.leftChild], nodes[tree, node.rightChild]):
            updated = contributions.copy()
            updated[PREDICTORS.index(slots[node.split.featureIndex])] += positive_rate(
                child
            ) - positive_rate(node)
            yield from iter_leaves(tree, child, updated)

    # Trees with an empty bootstrap sample are excluded from the average.
    n_nonempty = sum(any(nodes[tree, 0].impurityStats) for tree in trees)
    base_score = sum(positive_rate(nodes[tree, 0]) for tree in trees) / n_nonempty
    zeros = np.zeros(len(PREDICTORS))
    return base_score, [
        np.array(list(iter_leaves(tree, nodes[tree, 0], zeros))) / n_nonempty
        for tree in trees
    ]
