"""Train, persist and evaluate the supervised models.

All models are generalized linear models on engineered features, fitted by MLlib on the full training set. Newton's
method converges in a few passes and, unlike sampled trees or gradient descent, produces the same model regardless
of how the data is partitioned.

Categories and regions are free text with unbounded cardinality, so they are target encoded. A value's effect is the
difference between its mean target and the global mean, smoothed towards 0 for rare values. The effects are stored
in a lookup table that is joined to the input and saved with the model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import materialize_lookup, materialize
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

# Ridge penalties, tried in order until the fit converges. Only tiny, separable training sets need the stronger ones.
_REG_PARAMS = (0.003, 0.3, 30, 3e6)
_MAX_ITERATIONS = 25
_PRIOR_WEIGHT = 0.01
# Target encoding smoothing: each value is treated as having this many extra rows at the global mean.
_SMOOTHING_ROWS = 20
# Training rows are encoded out-of-fold to prevent target leakage.
_NUM_FOLDS = 5


class FittedModel(NamedTuple):
    """A fitted pipeline and, if it has categorical features, their target encodings (`effect` per `value`)."""

    learner: PipelineModel
    effects: DataFrame | None


@dataclass(frozen=True)
class FeatureSpec:
    """A model's features: named numeric SQL expressions, with nulls filled with 0, and categorical columns.

    The first column of the training examples must be their id.
    """

    numeric: dict[str, str]
    categorical: tuple[str, ...] = ()

    def fit_probability(self, examples: DataFrame, label_col: str) -> FittedModel:
        """Fit a logistic regression on a boolean label column."""
        train_df, effects = self._training_table(
            examples, label_col, prior_targets=(0.0, 1.0)
        )
        for penalty in _REG_PARAMS:
            pipeline_model = self._pipeline("binomial", penalty).fit(train_df)
            if pipeline_model.stages[-1].summary.numIterations < _MAX_ITERATIONS:
                return FittedModel(pipeline_model, effects)
        raise RuntimeError(f"The model of {label_col} does not converge")

    def fit_value(self, examples: DataFrame, target: str, prior: float) -> FittedModel:
        """Fit a least-squares regression. With no training examples, the model predicts `prior`."""
        train_df, effects = self._training_table(
            examples, target, prior_targets=(prior - 1, prior + 1)
        )
        return FittedModel(
            self._pipeline("gaussian", penalty=1e-5).fit(train_df), effects
        )

    def predict(self, model: FittedModel, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability or value to `df` as `output_col`. Unseen categories are encoded as 0."""
        encoded = self._encoded(df, model.effects)
        return model.learner.transform(encoded).select(
            *df.columns, F.col("prediction").alias(output_col)
        )

    def _training_table(
        self, examples: DataFrame, target: str, prior_targets: tuple[float, float]
    ) -> tuple[DataFrame, DataFrame | None]:
        fold_expr = f"pmod(hash({examples.columns[0]}), {_NUM_FOLDS}) AS fold"
        examples = examples.selectExpr(
            "*", f"double({target}) AS target", "1D AS weight", fold_expr
        )
        fold_effects = effects = None
        if self.categorical:
            examples = materialize(examples, "examples")
            fold_effects = self._effects(examples)
            effects = fold_effects.filter(f"fold = {_NUM_FOLDS}").drop("fold")
        # Two low-weight prior rows keep the fit well defined when the training set is empty or has only one class.
        prior_df = examples.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(prior_targets))).alias("target"),
            F.lit(_PRIOR_WEIGHT).alias("weight"),
        )
        encoded = self._encoded(
            examples.unionByName(prior_df, allowMissingColumns=True),
            fold_effects,
            "fold",
        )
        train_df = encoded.select("target", "weight", *self._inputs)
        return materialize(train_df.hint("rebalance"), "training_examples"), effects

    def _effects(self, examples: DataFrame) -> DataFrame:
        """Compute each value's out-of-fold `effect` per `fold`. The extra fold `_NUM_FOLDS` uses all rows."""
        category_keys = F.explode(
            F.array(*(F.expr(_category_key_sql(name)) for name in self.categorical))
        ).alias("value")
        centred_target = F.col("target") - examples.agg(F.avg("target")).scalar()
        return (
            examples.select(
                F.col("fold").alias("own_fold"),
                centred_target.alias("excess"),
                category_keys,
            )
            .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(_NUM_FOLDS))))
            .filter("fold != own_fold")
            .groupBy("value", "fold")
            .agg(F.expr(f"sum(excess) / (count(*) + {_SMOOTHING_ROWS}) AS effect"))
        )

    @property
    def _inputs(self) -> list[str]:
        return [f"x_{name}" for name in (*self.numeric, *self.categorical)]

    def _pipeline(self, family: str, penalty: float) -> Pipeline:
        estimator = GeneralizedLinearRegression(
            family=family,
            labelCol="target",
            weightCol="weight",
            regParam=penalty,
            maxIter=_MAX_ITERATIONS,
        )
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=self._inputs, outputCol="features"),
                estimator,
            ]
        )

    def _encoded(
        self, df: DataFrame, effects: DataFrame | None, *extra_join_keys: str
    ) -> DataFrame:
        if self.categorical:
            effects = materialize_lookup(effects, "category_effects")
        for name in self.categorical:
            joined = df.withColumn("value", F.expr(_category_key_sql(name))).join(
                effects, ["value", *extra_join_keys], "left"
            )
            df = joined.withColumn(f"x_{name}", F.expr("coalesce(effect, 0)")).drop(
                "value", "effect"
            )
        numeric_exprs = (
            f"coalesce(double({expr}), 0) AS x_{name}"
            for name, expr in self.numeric.items()
        )
        return df.selectExpr("*", *numeric_exprs)


def _category_key_sql(column: str) -> str:
    """Return SQL for a categorical value prefixed with its column name. Null is treated as a separate category."""
    return f"concat_ws('=', '{column}', {column})"


class ModelFolder:
    """Storage for one training run's fitted model, scores and evaluation metrics. Use a new path for each run."""

    def __init__(self, spark: SparkSession, path: str):
        self.model_path = f"{filesystem.qualify_path(spark, str(path))}/model"
        self.effects = StoredTable(spark, f"{path}/effects")
        self.scores = StoredTable(spark, f"{path}/scores")
        self.quality = StoredTable(spark, f"{path}/quality")

    def save(self, model: FittedModel) -> None:
        model.learner.save(self.model_path)
        if model.effects is not None:
            self.effects.replace(model.effects)

    def load(self) -> FittedModel:
        return FittedModel(
            PipelineModel.load(self.model_path),
            self.effects.read() if self.effects.exists() else None,
        )

    def report(self, metrics: DataFrame) -> None:
        """Save and log a single-row DataFrame of evaluation metrics."""
        log.info(
            "Quality of %s: %s",
            self.model_path,
            self.quality.replace(metrics).first().asDict(),
        )


def split(label_col: str, train_condition: str) -> str:
    """Return SQL that assigns each row to the 'unlabelled', 'train' or 'test' split."""
    return f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN {train_condition} THEN 'train' ELSE 'test' END"


def compute_classification_metrics(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute class counts, mean squared error and exact ROC AUC. The AUC is null unless both classes are present."""
    labels_and_scores = predictions.selectExpr(
        f"double({label_col}) AS label", f"{score_col} AS rawPrediction"
    )
    auc = BinaryClassificationEvaluator(numBins=0).evaluate(labels_and_scores)
    return labels_and_scores.selectExpr(
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
        "avg(pow(label - rawPrediction, 2)) AS mean_squared_error",
    ).withColumn(
        "area_under_roc", F.when(F.expr("positives > 0 AND negatives > 0"), auc)
    )
