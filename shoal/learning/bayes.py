"""A naive Bayes classifier backed by DataFrames, so it scales to any number of labels and feature values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoal.functions.sql import aliased_columns
from shoal.operators.joins import lookup_join
from shoal.operators.staging import checkpoint, collect_stats, materialize
from shoal.sources.store import Store

# Log-likelihoods are stored as integer multiples of this unit, so their sum does not depend on row order.
WEIGHT_UNIT = 1e-6


@dataclass(frozen=True)
class BayesModel:
    """A naive Bayes model over `inputs`: integer-valued SQL expressions in ascending order of cardinality.

    `evidence` holds the `weight` of each observed (`input`, `value`, `cluster`) combination, and the cluster's
    log `prior` relative to the majority class, `commonest`. Each value is smoothed with one pseudo-count
    distributed according to the priors, so rare values have little effect and unseen or null values have none.
    """

    inputs: Mapping[str, str]
    commonest: int | None
    evidence: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, inputs: Mapping[str, str]) -> "BayesModel":
        """Fit the model by counting each input's values per `cluster`."""
        priors = materialize(
            examples.groupBy("cluster").agg(*aliased_columns(examples="count(*)")),
            total="coalesce(sum(examples), 1)",
            largest="coalesce(max(examples), 1)",
            commonest="min_by(cluster, struct(-examples, cluster))",
        )
        stack_args = ", ".join(
            f"{name!r}, bigint({expr})" for name, expr in inputs.items()
        )
        unpivoted = examples.selectExpr(
            "cluster", f"stack({len(inputs)}, {stack_args}) AS (input, value)"
        )
        counts = checkpoint(
            unpivoted.filter("value IS NOT NULL")
            .groupBy("input", "value", "cluster")
            .count()
        )
        weights = aliased_columns(
            weight=f"bigint(log1p(count / examples * {priors.totals['total']}) / {WEIGHT_UNIT})",
            prior=f"bigint(ln(examples / {priors.totals['largest']}) / {WEIGHT_UNIT})",
        )
        evidence = lookup_join(counts, priors, ["cluster"]).select(
            "input", "value", "cluster", *weights
        )
        cardinalities = dict(
            counts.groupBy("input")
            .agg(*aliased_columns(values="count(DISTINCT value)"))
            .take(len(inputs))
        )
        sorted_inputs = {
            name: inputs[name]
            for name in sorted(inputs, key=lambda name: cardinalities.get(name, 0))
        }
        return cls(sorted_inputs, priors.totals["commonest"], evidence)

    @classmethod
    def load(cls, store: Store) -> "BayesModel":
        """Load the most recently saved model from the store."""
        return cls(
            store.details["inputs"], store.details["commonest"], store.read("evidence")
        )

    def save(self, store: Store) -> None:
        """Commit the model to the store."""
        store.commit(
            {"evidence": self.evidence},
            inputs=dict(self.inputs),
            commonest=self.commonest,
        )

    @property
    def commonest_label(self) -> str:
        """The majority class as a SQL literal, which is null if the training set was empty."""
        return "bigint(null)" if self.commonest is None else f"{self.commonest}L"

    def predict(self, df: DataFrame) -> DataFrame:
        """Append the most likely label as `predicted_cluster`, breaking ties by the lowest label.

        Inputs are scored one at a time for each distinct combination of values. Weights are non-negative,
        so only a label observed with the new value can outscore the current best. Low-cardinality inputs have
        many labels per value but are joined to few combinations, which avoids a cross join of rows and labels.
        """
        value_exprs = {
            f"_value{i}": f"bigint({expr})"
            for i, expr in enumerate(self.inputs.values())
        }
        features_df = df.select("*", *aliased_columns(**value_exprs))
        evidence = collect_stats(self.evidence)
        combinations = checkpoint(features_df.select(*value_exprs).distinct())

        keys, weight_tables, best = [], [], None
        for key, name in zip(value_exprs, self.inputs, strict=True):
            prefixes = combinations.select(*keys, key).distinct()
            if best is None:
                previous_best = prefixes.select(
                    "*", *aliased_columns(cluster=self.commonest_label, score="0L")
                )
            else:
                previous_best = lookup_join(prefixes, best, keys, null_safe=True)
            input_evidence = evidence.derive(
                evidence.frame.filter(f"input = {name!r}").withColumnRenamed(
                    "value", key
                )
            )
            candidates = lookup_join(
                prefixes,
                input_evidence.select(key, "cluster", "prior + weight AS score"),
                [key],
            )
            for previous_key, weight_table in zip(keys, weight_tables, strict=True):
                candidates = lookup_join(
                    candidates, weight_table, [previous_key, "cluster"], "left"
                )
                candidates = candidates.selectExpr(
                    *keys, key, "cluster", "score + coalesce(weight, 0) AS score"
                )
            keys = [*keys, key]
            weight_tables = [
                *weight_tables,
                input_evidence.select(key, "cluster", "weight"),
            ]
            argmax_aggs = aliased_columns(
                cluster="min_by(cluster, struct(-score, cluster))", score="max(score)"
            )
            best = materialize(
                previous_best.unionByName(candidates).groupBy(*keys).agg(*argmax_aggs)
            )
        return lookup_join(
            features_df,
            best.select(*keys, "cluster AS predicted_cluster"),
            keys,
            null_safe=True,
        ).drop(*keys)
