"""Linear regression on high-cardinality token features, such as names and words.

One coefficient per director would make the model too large for a single machine. Instead, each token is
target-encoded as the smoothed deviation of its training labels from the global mean. Token statistics
are stored as lookup tables and joined, so the regression needs only one coefficient per field.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.distribution import exact_quantile
from reelscope.operators.joins import join_lookup
from reelscope.storage import files
from reelscope.storage.frames import create_local_df
from reelscope.storage.scratch import checkpoint

TOKEN_SCHEMA = "token string, n bigint, surplus double"
PARAMETER_SCHEMA = "key string, smoothing map<string,double>, weights map<string,double>, intercept double"
# Winsorize labels by this fraction in each tail so that an outlier such as year 9999 cannot dominate an encoding.
CLIP_FRACTION = 0.005
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class TagRegression:
    """A fitted regression model. Input rows have a unique key, token arrays and non-null numeric features.

    Attributes:
        folder: Directory holding the parameters and one token table per array column, with each token's
            training row count and sum of residuals from the mean label.
        key: The column that uniquely identifies an example.
        smoothing: For each array column, the pseudo-count that shrinks token effects toward the global mean.
        weights: The coefficient of each array column's mean token effect, and of each numeric column.
        intercept: The prediction when all features are zero.
    """

    folder: str
    key: str
    smoothing: Mapping[str, float]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        is_train: Column,
        key: str,
        smoothing: Mapping[str, float],
        numeric_cols: Sequence[str],
        folder: str,
    ) -> DataFrame:
        """Fit the model on the training rows' non-null `label` and save it to `folder`.

        With no training rows, the model predicts 0. Returns all examples encoded for `predict_encoded`,
        which avoids a second token lookup.
        """
        train_df = examples.filter(is_train)
        lower, upper = (
            exact_quantile(train_df, "label", p)
            for p in (CLIP_FRACTION, 1 - CLIP_FRACTION)
        )
        clipped_label = F.least(F.greatest("label", F.lit(lower)), F.lit(upper)).cast(
            "double"
        )
        global_mean = train_df.agg(F.avg(clipped_label)).first()[0] or 0.0
        examples = examples.withColumn(
            "own_surplus", F.when(is_train, clipped_label - global_mean)
        )
        for field in smoothing:
            by_token = (
                examples.filter(is_train)
                .withColumn("token", F.explode(field))
                .groupBy("token")
            )
            token_stats = by_token.agg(
                F.count("*").alias("n"), F.sum("own_surplus").alias("surplus")
            )
            token_stats.write.parquet(files.join(folder, "tokens", field))

        feature_names = [*smoothing, *numeric_cols]
        model = cls(
            folder, key, dict(smoothing), dict.fromkeys(feature_names, 0.0), global_mean
        )
        encoded = checkpoint(model._encode(examples, F.col("own_surplus")))
        if lower != upper:
            features = array_to_vector(
                F.array(*[f"{field}_by_others" for field in smoothing], *numeric_cols)
            )
            regression = LinearRegression(
                labelCol="own_surplus", solver="normal", regParam=RIDGE_PENALTY
            )
            fitted = regression.fit(
                encoded.filter(is_train).withColumn("features", features)
            )
            weights = dict(
                zip(feature_names, fitted.coefficients.toArray().tolist(), strict=True)
            )
            model = replace(
                model, weights=weights, intercept=global_mean + fitted.intercept
            )
        params = [(model.key, model.smoothing, model.weights, model.intercept)]
        create_local_df(train_df.sparkSession, params, PARAMETER_SCHEMA).write.parquet(
            files.join(folder, "parameters")
        )
        return encoded

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TagRegression":
        return cls(
            folder,
            *spark.read.schema(PARAMETER_SCHEMA)
            .parquet(files.join(folder, "parameters"))
            .first(),
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with a `prediction`. Unseen tokens fall back to the global mean."""
        return self.predict_encoded(self._encode(examples, F.lit(None).cast("double")))

    def predict_encoded(self, encoded: DataFrame) -> DataFrame:
        prediction = sum(
            (F.col(name) * weight for name, weight in sorted(self.weights.items())),
            self.intercept,
        )
        loo_cols = [f"{field}_by_others" for field in self.smoothing]
        return encoded.withColumn("prediction", prediction).drop(
            *self.weights, *loo_cols, "own_surplus"
        )

    def _encode(self, examples: DataFrame, residual: Column) -> DataFrame:
        """Replace each array with its mean token effect and add a leave-one-out (LOO) `<field>_by_others`.

        Excluding a training row's own label prevents target leakage: otherwise a director with one movie
        would encode that movie's label, and the regression would overfit. Each field is joined separately,
        so a small vocabulary is broadcast even if another is too large.
        """
        n, residual_sum = F.col("n"), F.col("surplus")
        effect_dfs, agg_exprs = [], {}
        for index, (field, pseudo_count) in enumerate(self.smoothing.items()):
            stats = examples.sparkSession.read.schema(TOKEN_SCHEMA).parquet(
                files.join(self.folder, "tokens", field)
            )
            token_rows = join_lookup(
                examples.withColumn("token", F.explode(field)), stats, ["token"]
            )
            effect = residual_sum / (n + pseudo_count)
            loo_effect = (residual_sum - residual) / (n - 1 + pseudo_count)
            effect_cols = [effect.alias("plain"), loo_effect.alias("by_others")]
            effect_dfs.append(
                token_rows.select(self.key, F.lit(index).alias("field"), *effect_cols)
            )
            for name, effect_col in {
                field: "plain",
                f"{field}_by_others": "by_others",
            }.items():
                agg_exprs[name] = F.avg(
                    F.when(F.col("field") == index, F.coalesce(effect_col, F.lit(0.0)))
                ).alias(name)
        encoded = (
            reduce(DataFrame.union, effect_dfs)
            .groupBy(self.key)
            .agg(*agg_exprs.values())
        )
        return (
            examples.drop(*self.smoothing)
            .join(encoded, self.key, "left")
            .fillna(0.0, list(agg_exprs))
        )
