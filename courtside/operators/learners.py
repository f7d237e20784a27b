"""Base learners, z-score scaling and isotonic calibration.

Every learner maps the 28 differentials of a matchup to the probability
that t1 (the lower id in training, the first-named team when scoring) wins.

- logistic: z-scores fitted on the training rows, then L2 logistic
  regression with penalty ||w||^2 / (2C) on the summed log loss.
- forest: MLlib's random forest of bootstrapped trees.
- boosting: gradient-boosted trees with log loss.

Fits run on distributed DataFrames; nothing but fitted parameters and bounded
sums reaches the driver. The regressions of all validation folds take their
steps together (`logistic.fit_logistic`), and so do the boosted trees
(`boosting.fit_boosted`); forests are submitted concurrently from driver
threads, as MLlib's own `CrossValidator(parallelism=...)` does.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.boosting import BoostedTrees, fit_boosted
from courtside.operators.logistic import LogisticModel, fit_logistic
from courtside.operators.scorer import Calibrated, Linear, Trees, complete_trees, forest_trees, mean_probability, with_score
from courtside.schemas import DIFF_FEATURES
from courtside.session import active_session, work_dir

FEATURES_COL = "_features"
LABEL_COL = "_label"
_RAW, _PROB, _PRED = "_raw", "_prob", "_pred"

# Concurrent fits submitted by the fold loops; small fits are bound by per-job latency, not CPU,
# so more fits than cores keeps the executors busy.
DEFAULT_PARALLELISM = 16


@dataclass(frozen=True)
class LearnerSpec:
    """A base learner and its settings."""

    name: str
    params: dict = field(default_factory=dict)

    def with_params(self, **params) -> "LearnerSpec":
        return LearnerSpec(self.name, {**self.params, **params})


# Logistic regression: C is the inverse L2 strength on the summed log loss.
LOGISTIC = LearnerSpec("logistic", {"C": 0.05})
# Random forest: 500 trees of depth 5, 8 rows per leaf, 5 features per split.
FOREST = LearnerSpec("forest", {"num_trees": 500, "max_depth": 5, "min_rows_per_leaf": 8,
                                "features_per_split": 5, "seed": 42})
# Gradient boosting: 200 rounds of depth-3 trees, step 0.03, 80% rows per round.
BOOSTING = LearnerSpec("boosting", {"rounds": 200, "max_depth": 3, "learning_rate": 0.03,
                                    "subsample": 0.8, "seed": 42})
LEARNERS = (LOGISTIC, FOREST, BOOSTING)


# Relative fit cost, used to submit the slowest fits first so the pool does not end on one long fit.
FIT_COST = {"boosting": 3, "forest": 2, "logistic": 1}


def slowest_first(tasks, spec_of):
    """Order fit tasks by learner cost, the slowest first."""
    return sorted(tasks, key=lambda t: -FIT_COST.get(spec_of(t).name, 0))


def parallel_map(fn, items, parallelism: int = DEFAULT_PARALLELISM) -> list:
    """Apply `fn` to every item from a pool of driver threads, keeping item order.

    Each call submits its own Spark jobs; the scheduler runs them side by side.
    """
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


# --- scaling -----------------------------------------------------------------------------------

def scaler_stats(train: DataFrame, features: list[str] = DIFF_FEATURES) -> tuple[int, dict]:
    """Row count and, per feature, (mean, population deviation), a zero deviation counting as 1.

    One aggregate pass; only 2 numbers per feature come back to the driver.
    """
    row = train.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(features)],
    ).first()
    stats = {}
    for i, c in enumerate(features):
        m, s = row[f"_m{i}"], row[f"_s{i}"]
        stats[c] = (float(m) if m is not None else 0.0, float(s) if s else 1.0)
    return int(row["_n"]), stats


def standardized(stats: dict, features: list[str] = DIFF_FEATURES) -> list[Column]:
    """(x - mean) / deviation for every feature, keeping the feature names."""
    return [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) for c in features]


# --- fitting -----------------------------------------------------------------------------------

def _vector(features: list[str]) -> Column:
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias(FEATURES_COL)


class Forest:
    """A fitted MLlib forest."""

    name = "forest"

    def __init__(self, model, features: list[str]):
        self.model = model.setRawPredictionCol(_RAW).setProbabilityCol(_PROB).setPredictionCol(_PRED)
        self.features = list(features)

    def transform(self, df: DataFrame, prob: str = "p") -> DataFrame:
        """Add P(t1 wins) as `prob`."""
        scored = self.model.transform(df.withColumn(FEATURES_COL, _vector(self.features)))
        return scored.select(*df.columns, vector_to_array(F.col(_PROB))[1].alias(prob))


Learner = LogisticModel | Forest | BoostedTrees


def _fit_forest(spec: LearnerSpec, train: DataFrame, features: list[str], label: str) -> Forest:
    p = spec.params
    data = train.select(_vector(features), F.col(label).cast("double").alias(LABEL_COL))
    return Forest(RandomForestClassifier(
        numTrees=p["num_trees"], maxDepth=p["max_depth"], minInstancesPerNode=p["min_rows_per_leaf"],
        featureSubsetStrategy=str(p["features_per_split"]), bootstrap=True, seed=p["seed"],
        featuresCol=FEATURES_COL, labelCol=LABEL_COL,
    ).fit(data), features)


def fit_learner(spec: LearnerSpec, train: DataFrame, features: list[str] = DIFF_FEATURES, label: str = "label") -> Learner:
    """Fit one base learner on every row of `train` (rows must have all features)."""
    return fit_subsets([spec], train, {"all": F.lit(True)}, features, label)["all", spec.name]


def fit_subsets(specs, train: DataFrame, subsets: dict, features: list[str] = DIFF_FEATURES, label: str = "label",
                parallelism: int = DEFAULT_PARALLELISM) -> dict:
    """(subset name, learner name) -> learner fitted on the rows of `train` that meet the subset's condition.

    Half of the cores at most serve the forests' fits, so that the many short jobs of the boosted trees
    don't queue behind them.
    """

    def one(task):
        spec, names = task
        conditions = [subsets[name] for name in names]
        if spec.name == "boosting":
            fitted = fit_boosted(train, conditions, spec.params, features, label)
        elif spec.name == "logistic":
            fitted = fit_logistic(train, conditions, spec.params["C"], features, label)
        elif spec.name == "forest":
            fitted = [_fit_forest(spec, train.where(rows), features, label) for rows in conditions]
        else:
            raise ValueError(f"unknown learner {spec.name!r}")
        return {(name, spec.name): learner for name, learner in zip(names, fitted, strict=True)}

    names = list(subsets)
    tasks = [(spec, part) for spec in specs for part in ([[n] for n in names] if spec.name == "forest" else [names]) if part]
    cores = train.sparkSession.sparkContext.defaultParallelism
    fitted = parallel_map(one, slowest_first(tasks, lambda t: t[0]), min(parallelism, 2 + max(1, cores // 2)))
    return {key: learner for part in fitted for key, learner in part.items()}


def plain_model(learner: Learner) -> Linear | Trees:
    """The learner as arrays; its score is the margin, for forests the probability."""
    if isinstance(learner, LogisticModel):
        return Linear(*learner.on_plain_values())
    if isinstance(learner, BoostedTrees):
        return complete_trees(learner.start, *learner.trees)
    spark = active_session()
    path = work_dir(spark, "forest")
    learner.model.write().save(path)
    return forest_trees(spark.read.parquet(f"{path}/data"))


# --- isotonic calibration ----------------------------------------------------------------------

class CalibratedLearner:
    """k fitted learners, each with an isotonic map of its score; predicts the mean of the k calibrated outputs.

    Each isotonic map is non-decreasing in its learner's score, pools tied
    scores, interpolates linearly between fitted points and clamps at both
    ends.
    """

    def __init__(self, name: str, features: list[str], learners: list[Learner], members: list[Calibrated]):
        self.name = name
        self.features = features
        self.learners = learners
        self.members = members

    def transform(self, df: DataFrame, prob: str = "p") -> DataFrame:
        members = self.members
        return with_score(df, self.features, lambda x: mean_probability(members, x), prob)


def calibrate_all(names: list[str], folded: DataFrame, fitted: dict, k: int = 5, label: str = "label",
                  fold: str = "fold", parallelism: int = DEFAULT_PARALLELISM) -> list[CalibratedLearner]:
    """One `CalibratedLearner` per learner name.

    `fitted` maps (fold, learner name) to the learner fitted on the other
    folds (see `other_folds`); an isotonic map is fitted from its score on
    the fold itself to the label. `folded` carries a fold number in 0..k-1
    per row (see `stratified_folds`).
    """

    def calibrated(key):
        model = plain_model(fitted[key])
        held = with_score(folded.where(F.col(fold) == key[0]), fitted[key].features, model.score, "_score")
        isotonic = IsotonicRegression(featuresCol="_score", labelCol=LABEL_COL, isotonic=True).fit(
            held.select("_score", F.col(label).cast("double").alias(LABEL_COL)))
        return Calibrated(model, isotonic.boundaries.toArray(), isotonic.predictions.toArray())

    keys = [(j, name) for name in names for j in range(k)]
    members = dict(zip(keys, parallel_map(calibrated, keys, parallelism), strict=True))
    return [CalibratedLearner(name, fitted[0, name].features, [fitted[j, name] for j in range(k)], [members[j, name] for j in range(k)])
            for name in names]


def other_folds(k: int, fold: str = "fold") -> dict[int, Column]:
    """For each fold, the condition that a row is in another one."""
    return {j: F.col(fold) != j for j in range(k)}


def calibrate(spec: LearnerSpec, folded: DataFrame, k: int = 5, features: list[str] = DIFF_FEATURES,
              label: str = "label", fold: str = "fold", parallelism: int = DEFAULT_PARALLELISM
              ) -> CalibratedLearner:
    """Fit `spec` on all folds but one and an isotonic map on the held-out fold, k times."""
    fitted = fit_subsets([spec], folded, other_folds(k, fold), features, label, parallelism)
    return calibrate_all([spec.name], folded, fitted, k, label, fold, parallelism)[0]
