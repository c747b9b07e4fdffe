"""Propensity scoring using logistic regression with a learned offset per entity, such as a rep or a person.

Categorical features use weight-of-evidence (WoE) encoding: each value maps to its lift, the difference between its
log-odds and the overall log-odds. The regression is fitted on these lifts together with the other features, so every
value has a weight regardless of cardinality, with just one coefficient per feature. Training rows are pre-aggregated
by feature combination. Entity offsets come from a single aggregation of the regression's residuals.

A model is stored as a scorecard table: each row adds its ``weight`` to the log-odds.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import checkpoint, materialize
from dealhouse.sources.tables import Table

# Regularization pseudo-count: weights shrink towards zero as if each feature had this many extra rows with no effect.
PRIOR_ROWS = 30

# The kind column is one of intercept, magnitude, category or entity.
_MODEL_SCHEMA = (
    "kind string, feature string, value string, centre double, weight double"
)


@dataclass(frozen=True)
class Propensity:
    """Predicts the boolean ``outcome`` of each row from its ``categories``, ``magnitudes`` and ``entity``.

    Magnitudes are numeric features, such as amounts, and are log-transformed. Null or unseen feature values add
    nothing to the log-odds. No other column affects a score; ``key`` only identifies a row. Log values are rounded to
    ``log_decimals`` so similar rows can be aggregated before fitting. ``tolerance`` is the convergence threshold.
    """

    key: str
    outcome: str
    categories: tuple[str, ...]
    magnitudes: tuple[str, ...] = ()
    entity: str | None = None
    log_decimals: int = 1
    tolerance: float = 1e-3

    def train(self, df: DataFrame, model_table: Table) -> None:
        """Fit on the labeled rows in ``df`` and overwrite the stored model."""
        df = self._with_logarithms(df)
        scorecard = self._fit_regression(df)
        if self.entity:
            scorecard = scorecard.unionByName(
                self._entity_offsets(df, scorecard), allowMissingColumns=True
            )
        model_table.replace(scorecard)

    def score(self, df: DataFrame, model_table: Table, output_col: str) -> DataFrame:
        """Add the stored model's predicted probability as ``output_col``."""
        scorecard = model_table.read()
        scored = self._with_log_odds(self._with_logarithms(df), scorecard)
        log_odds = "_log_odds"
        if self.entity:
            offsets = scorecard.filter("kind = 'entity'").selectExpr(
                f"value AS {self.entity}", "weight AS _offset"
            )
            scored = join_skew_aware(scored, offsets, self.entity, self.key)
            log_odds = "_log_odds + coalesce(_offset, 0)"
        # Round off floating-point noise, which depends on the order in which task results were summed.
        return scored.selectExpr(
            *df.columns, f"round({_sigmoid_sql(log_odds)}, 6) AS {output_col}"
        )

    def _with_logarithms(self, df: DataFrame) -> DataFrame:
        log_sql = "round(log1p(IF({0} < 0, 0, {0})), {1}) AS _log_{0}".format
        return df.selectExpr(
            "*", *(log_sql(name, self.log_decimals) for name in self.magnitudes)
        )

    def _with_weights(
        self, df: DataFrame, weights: DataFrame, row_key: str
    ) -> DataFrame:
        """Look up ``_weight_<category>`` in ``weights`` by ``feature`` and ``value``. Unmatched values get 0."""
        for name in self.categories:
            lookup = weights.filter(f"feature = '{name}'").selectExpr(
                f"value AS {name}", f"weight AS _weight_{name}"
            )
            df = join_skew_aware(df, lookup, name, row_key)
        return df.fillna(0.0, [f"_weight_{name}" for name in self.categories])

    def _with_log_odds(self, df: DataFrame, scorecard: DataFrame) -> DataFrame:
        """Add ``_log_odds``, the sum of all model terms except the entity offset."""
        term_exprs = [f"_weight_{name}" for name in self.categories]
        for term in scorecard.filter("kind IN ('intercept', 'magnitude')").collect():
            factor = (
                f"coalesce(_log_{term.feature} - {term.centre!r}D, 0D)"
                if term.feature
                else "1D"
            )
            term_exprs.append(f"{term.weight!r}D * {factor}")
        # Materialize category weights without the entity rows so Spark picks the join strategy from their actual size.
        weights = materialize(scorecard.filter("kind = 'category'"), "weights")
        return self._with_weights(df, weights, self.key).withColumn(
            "_log_odds", F.expr(" + ".join(sorted(term_exprs)))
        )

    def _fit_regression(self, df: DataFrame) -> DataFrame:
        log_cols = [f"_log_{name}" for name in self.magnitudes]
        feature_cols = [*self.categories, *log_cols]
        # A pseudo-observation with outcome 0.5 keeps the fit defined for empty or single-class input.
        pseudo_observation = df.sparkSession.sql("SELECT 0.5D AS outcome")
        labeled = df.selectExpr(*feature_cols, f"double({self.outcome}) AS outcome")
        examples = labeled.unionByName(pseudo_observation, allowMissingColumns=True)
        aggregated = examples.groupBy(*feature_cols).agg(
            *alias_expressions(rows="count(*)", wins="sum(outcome)")
        )
        aggregated = materialize(
            aggregated.withColumn("cell", F.xxhash64(*feature_cols)), "cells"
        )

        mean_exprs = (
            f"round(coalesce(sum({name} * rows) / sum(nvl2({name}, rows, NULL)), 0), 4)"
            for name in log_cols
        )
        row_count, base_rate, *means = aggregated.selectExpr(
            "sum(rows)", "sum(wins) / sum(rows)", *mean_exprs
        ).first()
        lifts = materialize(self._lifts(aggregated, base_rate), "lifts")
        feature_array = F.array(
            *(f"_weight_{name}" for name in self.categories),
            *(F.zeroifnull(F.col(name) - mean) for name, mean in zip(log_cols, means)),
        )
        training_cols = alias_expressions(
            features=array_to_vector(feature_array), label="wins / rows"
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="rows",
            regParam=PRIOR_ROWS / row_count,
            tol=self.tolerance,
        ).fit(
            checkpoint(
                self._with_weights(aggregated, lifts, "cell").select(
                    *training_cols, "rows"
                )
            )
        )

        coefficients = dict(
            zip(
                [*self.categories, *self.magnitudes],
                map(float, regression.coefficients),
            )
        )
        terms = [
            ("magnitude", name, None, mean, coefficients[name])
            for name, mean in zip(self.magnitudes, means)
        ]
        terms.append(("intercept", None, None, None, regression.intercept))
        coefficient = F.create_map(
            *(F.lit(item) for pair in coefficients.items() for item in pair)
        )[F.col("feature")]
        weights = lifts.withColumns(
            {"kind": F.lit("category"), "weight": coefficient * F.col("weight")}
        )
        return create_small_dataframe(
            df.sparkSession, terms, _MODEL_SCHEMA
        ).unionByName(weights, allowMissingColumns=True)

    def _lifts(self, aggregated: DataFrame, base_rate: float) -> DataFrame:
        """Compute each categorical value's smoothed log odds ratio against ``base_rate`` as ``weight``."""
        pairs = ", ".join(f"'{name}', string({name})" for name in self.categories)
        values = aggregated.selectExpr(
            "rows",
            "wins",
            f"explode(CAST(map({pairs}) AS map<string,string>)) (feature, value)",
        )
        lift = f"ln((sum(wins) / {base_rate!r}D + {PRIOR_ROWS}) / (sum(rows - wins) / {1 - base_rate!r}D + {PRIOR_ROWS}))"
        return (
            values.filter("value IS NOT NULL")
            .groupBy("feature", "value")
            .agg(*alias_expressions(weight=lift))
        )

    def _entity_offsets(self, df: DataFrame, scorecard: DataFrame) -> DataFrame:
        """Estimate each entity's offset with one Newton step, with shrinkage based on the between-entity variance."""
        entity_stats = (
            self._with_log_odds(df.filter(f"{self.entity} IS NOT NULL"), scorecard)
            .selectExpr("*", f"{_sigmoid_sql('_log_odds')} AS _chance")
            .groupBy(*alias_expressions(value=self.entity))
            .agg(
                *alias_expressions(
                    surprise=f"sum(double({self.outcome}) - _chance)",
                    evidence="sum(_chance * (1 - _chance))",
                )
            )
        )
        variance = entity_stats.selectExpr(
            "greatest(sum(surprise * surprise / evidence - 1) / sum(evidence), 0)"
        )
        return entity_stats.withColumn("variance", variance.scalar()).selectExpr(
            "'entity' AS kind",
            f"'{self.entity}' AS feature",
            "value",
            "variance * surprise / (1 + variance * evidence) AS weight",
        )


def _sigmoid_sql(log_odds: str) -> str:
    """Return SQL for the sigmoid of ``log_odds``, clipped so that every row's variance ``p * (1 - p)`` is nonzero."""
    return f"1 / (1 + exp(-greatest(-30, least(30, {log_odds}))))"
