"""Watch-model experiments: train, score, evaluate and store one or more settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from viewloom.operators import bayes, evaluation
from viewloom.session import materialize
from viewloom.sources.files import write_csv

METRIC_FIELDS = [
    StructField("accuracy", DoubleType()), StructField("precision", DoubleType()),
    StructField("recall", DoubleType()), StructField("trending_overlap", DoubleType()),
    StructField("n_actual", LongType()), StructField("n_predicted", LongType()),
    StructField("n_scored", LongType()), StructField("n_unscored", LongType()),
]
METRIC_SCHEMA = StructType(METRIC_FIELDS)


@dataclass
class Setting:
    """One experiment setting."""
    keep_fraction: float = 1.0
    lam: float = 1.0
    threshold: float = 0.0
    leak_free: bool = False
    laplace: bool = False
    name: str = "demo"

    @property
    def scores_folder(self) -> str:
        return f"{self.name}_mis_{self.keep_fraction}_lam_{self.lam}_test"


def evaluate(spark: SparkSession, scored: DataFrame, history: DataFrame, users: DataFrame,
             videos: DataFrame, threshold: float, leak_free: bool = False) -> dict:
    """Metrics of one scored model at one threshold, as a dict of plain values."""
    return evaluate_predicted(bayes.predict(scored, threshold), history, users, videos, leak_free)


def evaluate_predicted(predicted: DataFrame, history: DataFrame, users: DataFrame, videos: DataFrame,
                       leak_free: bool = False) -> dict:
    """Metrics of predictions, be they rows per user and profile or added up over users."""
    summary = materialize(bayes.profile_summary(predicted))
    conf = bayes.with_metrics(bayes.confusion(summary)).first()
    if leak_free:
        # Who watched only test videos has no prior in this model, so it has no pairs to predict.
        users = users.join(bayes.priors(history, videos, leak_free=True), "user_id", "left_semi")
    trend = evaluation.trending_overlap(
        evaluation.trending_videos(summary, history, users, videos)).first()
    return {
        "accuracy": conf["accuracy"], "precision": conf["precision"], "recall": conf["recall"],
        "trending_overlap": float(trend["overlap"]), "n_actual": int(trend["n_actual"]),
        "n_predicted": int(trend["n_predicted"]),
        "n_scored": int(conf["tp"] + conf["fp"] + conf["fn"] + conf["tn"]),
        "n_unscored": int(conf["n_unscored"]),
    }


def stored_counts(history: DataFrame, users: DataFrame, videos: DataFrame, keep_fraction: float,
                  leak_free: bool = False) -> DataFrame:
    """``bayes.user_counts`` from a stored table, for several readers."""
    return materialize(bayes.user_counts(history, users, videos, keep_fraction, leak_free=leak_free))


def run_experiment(spark: SparkSession, history: DataFrame, users: DataFrame, videos: DataFrame,
                   setting: Setting = Setting(), out: str | None = None,
                   per_user: DataFrame | None = None) -> dict:
    """Train, score and evaluate one setting; optionally store the model and the result line.

    The model is stored as each user's likelihoods and prior, which are linear in
    the users; the likelihoods are compressed, as they name the catalog's values again
    for each user.  The score of any test pair is a sum of four of these likelihoods and
    the prior.
    """
    if per_user is None:
        per_user = stored_counts(history, users, videos, setting.keep_fraction, setting.leak_free)
    predicted = bayes.predicted_profiles(history, users, videos, lam=setting.lam, leak_free=setting.leak_free,
                                         laplace=setting.laplace, per_user=per_user, thresholds=[setting.threshold])
    result = evaluate_predicted(predicted, history, users, videos, setting.leak_free)
    if out:
        counts = bayes.on_grid(per_user, videos)
        likelihoods = bayes.likelihood_rows(bayes.with_log_likelihoods(counts, setting.lam, setting.laplace))
        write_csv(likelihoods, f"{out}/{setting.scores_folder}/likelihoods", compression="gzip")
        write_csv(bayes.priors(history, videos, setting.leak_free), f"{out}/{setting.scores_folder}/priors")
        line = evaluation.metrics_sentence(result["accuracy"], result["precision"],
                                           result["recall"], result["trending_overlap"])
        spark.createDataFrame([(line,)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{out}/result.txt")
        result["sentence"] = line
    return result


def metrics_frame(spark: SparkSession, rows: list[dict], extra: list[StructField] = ()) -> DataFrame:
    """A small DataFrame of experiment results (one row per setting)."""
    fields = list(extra) + METRIC_FIELDS
    data = [tuple(r[f.name] for f in fields) for r in rows]
    return spark.createDataFrame(data, StructType(fields))


def run_param_grid(spark: SparkSession, history: DataFrame, users: DataFrame, videos: DataFrame,
                   lambdas=(0.0, 1.0, 2.0), keep_fractions=(1.0,), threshold: float = 0.0,
                   out: str | None = None) -> DataFrame:
    """One experiment per (keep_fraction, lambda); counts are trained once per keep fraction."""
    rows = []
    for kf in keep_fractions:
        per_user = stored_counts(history, users, videos, keep_fraction=kf)
        for lam in lambdas:
            setting = Setting(keep_fraction=float(kf), lam=float(lam), threshold=threshold)
            res = run_experiment(spark, history, users, videos, setting,
                                 f"{out}/kf_{kf}_lam_{lam}" if out else None, per_user)
            rows.append(dict(res, keep_fraction=float(kf), **{"lambda": float(lam)}))
    extra = [StructField("keep_fraction", DoubleType()), StructField("lambda", DoubleType())]
    return metrics_frame(spark, rows, extra)


def threshold_sweep(history: DataFrame, users: DataFrame, videos: DataFrame,
                    thresholds=(0.0, 0.1), lam: float = 1.0) -> DataFrame:
    """Confusion counts and metrics per threshold, from one trained and scored model."""
    swept = bayes.predicted_profiles(history, users, videos, lam=lam, thresholds=thresholds)
    conf = bayes.confusion(bayes.profile_summary(swept, by=["threshold"]), by=["threshold"])
    return bayes.with_metrics(conf).select("threshold", "tp", "fp", "fn", "tn", "n_unscored",
                                           "accuracy", "precision", "recall")
