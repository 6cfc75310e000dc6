"""Logistic regression on named feature columns, with model persistence for later scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.files import Files

READY_MARKER = ".ready"
NUM_HASHED_FEATURES = 1 << 14
REGULARIZATION = 0.01


@dataclass(frozen=True)
class Classifier:
    """Binary classifier for a boolean `label` column. Null features are ignored.

    String features are hashed, so no vocabulary is stored and unseen values have no weight.
    """

    features: Sequence[str]
    label: str

    def fit(self, train_df: DataFrame, model_dir: str) -> LogisticRegressionModel:
        """Fit a model and save it as a new timestamped version in `model_dir`."""
        labelled_df = train_df.select(
            *self.features, col(self.label).cast("double").alias("_label")
        )
        # Add one row with null features per class so the fit is defined when a class is missing.
        placeholder_df = train_df.sparkSession.range(0, 2, 1, 1).toDF("_label")
        model = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            probabilityCol="_chances",
            regParam=REGULARIZATION,
            tol=1e-4,
            family="binomial",
        ).fit(
            self._vectorize(
                labelled_df.unionByName(placeholder_df, allowMissingColumns=True)
            )
        )
        path = f"{model_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        model.save(path)
        Files(train_df.sparkSession, model_dir).publish_text(path + READY_MARKER, "")
        return model

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> LogisticRegressionModel:
        """Load the latest model that `fit` finished saving."""
        markers = Files(spark, model_dir).matching(f"{model_dir}/*{READY_MARKER}")
        if not markers:
            raise FileNotFoundError(f"no model is stored in {model_dir}")
        return LogisticRegressionModel.load(markers[-1].removesuffix(READY_MARKER))

    def score(
        self, model: LogisticRegressionModel, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the predicted probability of the positive class."""
        scored_df = model.transform(self._vectorize(df))
        return scored_df.select(
            *df.columns, vector_to_array("_chances")[1].alias(output_col)
        )

    def _vectorize(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            numFeatures=NUM_HASHED_FEATURES,
            inputCols=list(self.features),
            outputCol="_features",
        )
        return hasher.transform(df)
