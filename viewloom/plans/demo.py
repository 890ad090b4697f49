"""The whole demo in order, each stage reading what the previous stages stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewloom.operators import synth
from viewloom.operators.bayes import split_videos
from viewloom.plans.cleaning_jobs import run_clean_users, run_clean_videos
from viewloom.plans.experiment import Setting, run_experiment
from viewloom.plans.history_job import run_history_generation
from viewloom.plans.reports_job import run_viewing_reports
from viewloom.sources.files import snapshot


def run_demo(spark: SparkSession, user_lines: DataFrame, catalog: DataFrame, quotas: DataFrame,
             profiles: DataFrame, out: str, setting: Setting = Setting(),
             user_fraction: float = 1.0, video_fraction: float = 1.0) -> dict:
    """Clean, synthesize a history, report on it, then train and evaluate the watch model.

    Every stage overwrites its own folder under ``out`` and the randomness is
    keyed, so rerunning after a stop at any stage gives the same outputs.  The
    fractions are the shares of users and videos that the history is made from.
    Returns the experiment's metrics.
    """
    users = run_clean_users(spark, user_lines, f"{out}/clean/users")
    videos = run_clean_videos(spark, catalog, f"{out}/clean/videos")
    history = run_history_generation(spark, users, videos, quotas, profiles, f"{out}/history",
                                     user_fraction, video_fraction)
    run_viewing_reports(spark, history, users, videos, profiles, f"{out}/reports")
    return run_experiment(spark, history, users, videos, setting, f"{out}/model")


SEED_SIZES = ("categories", "raw_users", "raw_videos", "clean_users", "clean_videos", "quota_views", "history_views",
              "viewers", "test_videos")


def generate_seed(spark: SparkSession, feed: DataFrame, people: DataFrame, titles: DataFrame, users: int, videos: int,
                  out: str, seed: int = 0) -> dict[str, DataFrame]:
    """Write generated categories, raw users and videos with flaws, and quotas under ``out``; returns them as stored.

    Names, places and occupations come from ``people``, video titles from ``titles``.
    """
    categories = snapshot(spark, synth.category_dimension(feed, seed), f"{out}/categories")
    made = synth.spoil_users(synth.synth_users(spark, users, people, categories, seed), seed=seed)
    catalog = synth.spoil_videos(synth.synth_videos(spark, videos, people, titles, categories, seed), seed=seed)
    return {"categories": categories,
            "users": snapshot(spark, synth.as_export_lines(made), f"{out}/users"),
            "videos": snapshot(spark, catalog, f"{out}/videos"),
            "quotas": snapshot(spark, synth.quota_split(made, seed=seed), f"{out}/quotas")}


def run_demo_from_seed(spark: SparkSession, feed: DataFrame, people: DataFrame, titles: DataFrame, out: str,
                       users: int | None = None, videos: int | None = None, seed: int = 0, **settings) -> dict:
    """The demo on generated data: table sizes (``SEED_SIZES``) and the experiment's metrics.

    Without given sizes there are as many raw users and videos as ``people`` and
    ``titles`` have rows.  ``settings`` are those of ``run_demo``.
    """
    raw = generate_seed(spark, feed, people, titles, people.count() if users is None else users,
                        titles.count() if videos is None else videos, f"{out}/seed", seed)
    result = run_demo(spark, raw["users"], raw["videos"], raw["quotas"], raw["categories"], out, **settings)
    clean_users, clean_videos, history = (spark.read.parquet(f"{out}/{t}") for t in (
        "clean/users", "clean/videos", "history/wh"))
    seen = history.agg(F.count("*"), F.count_distinct("wh_user_id")).first()
    wanted = raw["quotas"].join(clean_users, "user_id", "left_semi").agg(F.sum("views_req_for_user")).first()[0]
    sizes = (raw["categories"].count(), raw["users"].count(), raw["videos"].count(), clean_users.count(),
             clean_videos.count(), wanted or 0, *seen, split_videos(clean_videos).where("split = 'test'").count())
    return dict(zip(SEED_SIZES, sizes)) | result


def _demo_sql() -> str:
    from viewloom.operators.affinity import augmented_sql
    from viewloom.operators.bayes import model_sql
    synthesized = (", watch_events AS (SELECT user_id AS wh_user_id, video_id AS wh_video_id "
                   "FROM numbered WHERE pos < views_from_bucket)\n")
    return augmented_sql(synthesized + "SELECT * FROM (" + model_sql("SELECT * FROM experiment")
                         + ")")


# DuckDB statement of the demo's returned metrics: the watch model trained and
# evaluated on the synthesized history (the quota picks; the model ignores dates).
DEMO_END_TO_END_SQL = _demo_sql()
