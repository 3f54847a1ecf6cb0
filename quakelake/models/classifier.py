"""Logistic regression over named feature expressions, with model persistence."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.scratch import materialize_measured

# Size of the hashed feature vector. Hashing handles unseen networks without a vocabulary.
_NUM_FEATURES = 2_048

# Regularization acts as a prior with the weight of this many examples. The minimum penalty keeps
# convergence fast on very large training sets.
_PRIOR_EXAMPLES = 5
_MIN_REG_PARAM = 2e-3


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip a value to [`low`, `high`] to limit the influence of outliers. Preserves nulls."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column `label` from `features` and saves its model in `folder`.

    String and boolean features are categorical. Null features contribute nothing to the score, so
    numeric features should be centered on 0. Features with a larger scale are regularized less.
    """

    label: str
    features: Mapping[str, Column]
    folder: str

    def fit(self, examples: DataFrame) -> None:
        """Train on labeled rows and save the model, overwriting any existing one."""
        reg_param = max(_PRIOR_EXAMPLES / (examples.count() + 1), _MIN_REG_PARAM)
        # Standardization would weaken the penalty on rare categories and let them overfit.
        estimator = LogisticRegression(
            family="binomial", regParam=reg_param, standardization=False, tol=1e-4
        )
        label = F.col(self.label).cast("double").alias("label")
        model = estimator.fit(self._with_vector(examples).select("features", label))
        model.write().overwrite().save(self.folder)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the saved model's predicted probability that the label is true."""
        model = LogisticRegressionModel.load(self.folder)
        prob = vector_to_array(F.col("probability"))[1]
        return model.transform(self._with_vector(df)).select(
            *df.columns, prob.alias("score")
        )

    def backtest(self, examples: DataFrame, is_training: Column) -> DataFrame:
        """Fit on the training rows and score the rest. Without training rows, scores are 0.5."""
        examples, metrics = materialize_measured(
            examples, training=F.count_if(is_training)
        )
        holdout = examples.filter(~is_training)
        if not metrics["training"]:
            return holdout.withColumn("score", F.lit(0.5))
        self.fit(examples.filter(is_training))
        return self.score(holdout)

    def _with_vector(self, df: DataFrame) -> DataFrame:
        feature_cols = {f"feature_{name}": expr for name, expr in self.features.items()}
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_FEATURES,
        )
        return hasher.transform(df.withColumns(feature_cols))
