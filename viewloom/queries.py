"""Named queries over a data folder: each takes (spark, data_root) and returns a DataFrame.

These are the library's entry points for ad-hoc use and for the command line
(``python -m viewloom QUERY DATA_ROOT``).  Queries that must write files write
under a fresh folder of the shared root (see ``viewloom.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewloom.operators import cleaning, enrich, history as hist, reports
from viewloom.plans import storage
from viewloom.plans.inputs import Inputs
from viewloom.session import is_folder, materialize, run_folder
from viewloom.sources.category_feed import scan_category_feed
from viewloom.sources.tables import table_path
from viewloom.sources.user_lines import scan_user_lines
from viewloom.sources.video_catalog import scan_videos_typed


def q_scan_user_lines(spark: SparkSession, root: str) -> DataFrame:
    return scan_user_lines(Inputs(spark, root).raw("user_lines"))


def q_scan_videos_typed(spark: SparkSession, root: str) -> DataFrame:
    return scan_videos_typed(Inputs(spark, root).raw("video_catalog"))


def q_scan_category_feed(spark: SparkSession, root: str) -> DataFrame:
    return scan_category_feed(Inputs(spark, root).raw("category_feed"))


def q_cleaning_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cleaning.cleaning_rule_counts(i.raw("user_lines"), i.raw("video_catalog"))


def q_enrich_history(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return enrich.enrich_history(i.history, i.users, i.videos, i.profiles)


def q_orphan_views(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return enrich.orphan_views(i.history, i.users, i.videos)


def q_report_top_users(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_top_users(i.history, i.users)


def q_report_by_location(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_by_location(i.history, i.users)


def q_report_top_categories_us(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_top_categories_us(i.history, i.users, i.videos)


def q_report_top_durations(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_top_durations(i.history, i.videos)


def q_report_top_videos(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_top_videos(i.history, i.videos)


def q_report_top_resolutions(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_top_resolutions(i.history, i.users)


def q_report_bottom_categories_female(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_bottom_categories_female(i.history, i.users, i.videos)


def q_report_bottom_categories_female_normalized(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_bottom_categories_female(i.history, i.users, i.videos, normalize=True)


def q_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_by_month(Inputs(spark, root).history)


def q_report_by_category(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_by_category(i.history, i.videos)


def q_report_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_by_occupation(i.history, i.users)


def q_report_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.report_distinct_viewers(i.history, i.videos)


def q_approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_viewers(Inputs(spark, root).history)


def q_history_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return hist.history_dedupe(Inputs(spark, root).history)


def q_history_month_partitions(spark: SparkSession, root: str) -> DataFrame:
    return storage.store_history_by_month(spark, Inputs(spark, root).history,
                                          run_folder(spark, "history_by_month"))


def q_sink_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return storage.csv_round_trip(spark, Inputs(spark, root).videos,
                                  run_folder(spark, "videos_csv"))


def _augmented(spark: SparkSession, root: str):
    from viewloom.operators import affinity
    i = Inputs(spark, root)
    return (affinity.augment_users(i.users, i.quotas),
            affinity.augment_videos(i.videos, i.profiles))


def q_augment_users(spark: SparkSession, root: str) -> DataFrame:
    return _augmented(spark, root)[0]


def q_augment_videos(spark: SparkSession, root: str) -> DataFrame:
    return _augmented(spark, root)[1]


def q_affinity_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    return affinity.affinity_tier_counts(*_augmented(spark, root))


def q_quota_pick(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    return affinity.quota_pick(*_augmented(spark, root)).select("user_id", "video_id",
                                                                "weight_bucket")


def q_quota_pick_inclusive(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    return affinity.quota_pick(*_augmented(spark, root), inclusive=True) \
        .select("user_id", "video_id", "weight_bucket")


def q_history_view_date(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    picks = affinity.quota_pick(*_augmented(spark, root))
    return picks.select("user_id", "video_id", affinity.view_date().alias("view_date"))


def q_history_view_duration(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    picks = affinity.quota_pick(*_augmented(spark, root))
    return picks.select("user_id", "video_id", affinity.view_duration().alias("view_duration"))


def q_history_view_duration_long_buckets(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    picks = affinity.quota_pick(*_augmented(spark, root))
    return picks.select("user_id", "video_id",
                        affinity.view_duration(affinity.LONG_BUCKETS_CLEAN).alias("view_duration"))


def q_history_generate(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.history_job import run_history_generation
    i = Inputs(spark, root)
    return run_history_generation(spark, i.users, i.videos, i.quotas, i.profiles,
                                  run_folder(spark, "history_generate"))


def _model_inputs(spark: SparkSession, root: str):
    """History plus cleaned users and videos, the latter computed once and checkpointed.

    The model reads both dimensions in many small steps; materializing them
    keeps every step from re-running the cleaning.
    """
    i = Inputs(spark, root)
    return i.history, materialize(i.users), materialize(i.videos)


def q_nb_temporal_split(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    return bayes.temporal_split(Inputs(spark, root).videos)


def q_nb_feature_grid(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    i = Inputs(spark, root)
    return bayes.feature_grid(i.users, bayes.feature_values(i.videos))


def q_nb_priors(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    i = Inputs(spark, root)
    return bayes.priors(i.history, i.videos)


def q_nb_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    counts = bayes.training_counts(*_model_inputs(spark, root))
    return bayes.likelihood_rows(bayes.with_log_likelihoods(counts, 1.0))


def q_nb_laplace(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    counts = bayes.training_counts(*_model_inputs(spark, root))
    return bayes.likelihood_rows(bayes.with_log_likelihoods(counts, 1.0, laplace=True))


def _summary(spark: SparkSession, root: str):
    """History, users and videos, with the watch model's summary per test profile."""
    from viewloom.operators import bayes
    inputs = _model_inputs(spark, root)
    return *inputs, bayes.profile_summary(bayes.predicted_profiles(*inputs))


def q_nb_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feature profile of test videos: confusion counts over all users, and predicted viewers."""
    return _summary(spark, root)[-1]


def q_eval_confusion(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    return bayes.confusion(_summary(spark, root)[-1])


def q_eval_metrics(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    return bayes.with_metrics(q_eval_confusion(spark, root)).select("accuracy", "precision", "recall")


def q_trending_videos(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import evaluation
    history, users, videos, summary = _summary(spark, root)
    return evaluation.trending_videos(summary, history, users, videos)


def q_eval_trending_overlap(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import evaluation
    return evaluation.trending_overlap(q_trending_videos(spark, root))


def q_nb_experiment(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.experiment import metrics_frame, run_experiment
    res = run_experiment(spark, *_model_inputs(spark, root), out=run_folder(spark, "nb"))
    return metrics_frame(spark, [res])


def q_nb_leak_free(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.experiment import Setting, metrics_frame, run_experiment
    res = run_experiment(spark, *_model_inputs(spark, root), Setting(leak_free=True))
    return metrics_frame(spark, [res])


def q_nb_param_grid(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.experiment import run_param_grid
    return run_param_grid(spark, *_model_inputs(spark, root), out=run_folder(spark, "nb_grid"))


def q_nb_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.experiment import threshold_sweep
    return threshold_sweep(*_model_inputs(spark, root))


def q_metrics_sentence(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.experiment import run_experiment
    res = run_experiment(spark, *_model_inputs(spark, root), out=run_folder(spark, "nb"))
    return spark.createDataFrame([(res["sentence"],)], "value string")


def _landing(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, be it stored as one file or as a folder of parts."""
    path = table_path(root, table)
    return (path, "*") if is_folder(spark, path) else (root.rstrip("/"), f"{table}.parquet")


def q_viewing_reports(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.reports_job import run_viewing_reports
    i = Inputs(spark, root)
    return run_viewing_reports(spark, i.history, i.users, i.videos, i.profiles,
                               run_folder(spark, "viewing_reports"))


def q_demo_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.demo import run_demo
    from viewloom.plans.experiment import metrics_frame
    i = Inputs(spark, root)
    res = run_demo(spark, i.raw("user_lines"), i.raw("video_catalog"), i.quotas, i.profiles,
                   run_folder(spark, "demo"))
    return metrics_frame(spark, [res])


def q_snapshot_sample(spark: SparkSession, root: str, fraction: float = 0.05,
                      seed: int = 1) -> DataFrame:
    from pyspark.sql import functions as F
    from viewloom.functions.random import keep_with_probability
    from viewloom.sources.files import snapshot
    users = Inputs(spark, root).users.select("user_id").distinct()
    sample = users.where(keep_with_probability(fraction, seed, "users", F.col("user_id")))
    return snapshot(spark, sample, run_folder(spark, "user_sample"))


def q_category_dimension(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.synth import category_dimension
    from viewloom.sources.files import snapshot
    dims = category_dimension(Inputs(spark, root).raw("category_feed"))
    return snapshot(spark, dims, run_folder(spark, "categories"))


def q_quota_split(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.synth import quota_split
    return quota_split(Inputs(spark, root).users)


def q_assign_interest(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.synth import assign_interest
    i = Inputs(spark, root)
    return assign_interest(i.users, i.profiles)


def q_inject_noise(spark: SparkSession, root: str) -> DataFrame:
    """Corrupted clean users and videos, each as JSON text with the name of its table."""
    from pyspark.sql import functions as F
    from viewloom.operators.synth import inject_noise
    i = Inputs(spark, root)

    def rows(table: str, df: DataFrame, key: str) -> DataFrame:
        noisy = inject_noise(df, key=key)
        return noisy.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                            F.to_json(F.struct(*noisy.columns), {"ignoreNullFields": "false"}).alias("noisy_row"))
    return rows("user_lines", i.users, "user_id").union(rows("video_catalog", i.videos, "video_id"))


def q_affinity_class_scores(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import affinity
    return affinity.affinity_class_scores(*_augmented(spark, root))


def q_nb_training_counts(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators import bayes
    return bayes.training_counts(*_model_inputs(spark, root)).drop("n_values")


def q_synth_users(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """As many generated users as the clean user table holds, named from its vocabulary."""
    from viewloom.operators.synth import synth_users
    i = Inputs(spark, root)
    users = materialize(i.users)
    return synth_users(spark, users.count(), users, i.profiles, seed)


def q_synth_videos(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """As many generated videos as the clean catalog holds, over the profiled categories."""
    from viewloom.operators.synth import synth_videos
    i = Inputs(spark, root)
    users = materialize(i.users)
    videos = materialize(i.videos)
    return synth_videos(spark, videos.count(), users, videos, i.profiles, seed)


def q_trending_by_month(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.audience import trending_by_month
    i = Inputs(spark, root)
    return trending_by_month(i.history, i.videos)


def q_category_audience(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.audience import category_audience
    i = Inputs(spark, root)
    return category_audience(i.history, i.users, i.videos, i.profiles)


def q_history_generate_profile(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.plans.history_job import history_profile
    return history_profile(*_augmented(spark, root))


def q_viewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.audience import viewer_profiles
    i = Inputs(spark, root)
    return viewer_profiles(i.history, i.users, i.videos)


def q_watch_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ten new videos that each user is most likely to watch."""
    from viewloom.operators import bayes
    history, users, videos = _model_inputs(spark, root)
    return bayes.recommend(bayes.scored_profiles(history, users, videos), history, videos)


def q_demo_from_seed(spark: SparkSession, root: str, **settings) -> DataFrame:
    """The demo on generated data of the clean tables' sizes."""
    from pyspark.sql.types import LongType, StructField
    from viewloom.plans.demo import SEED_SIZES, run_demo_from_seed
    from viewloom.plans.experiment import metrics_frame
    i = Inputs(spark, root)
    res = run_demo_from_seed(spark, i.raw("category_feed"), materialize(i.users), materialize(i.videos),
                             run_folder(spark, "demo_from_seed"), **settings)
    return metrics_frame(spark, [res], [StructField(c, LongType()) for c in SEED_SIZES])


def q_watch_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.summaries import watch_time_quantiles
    i = Inputs(spark, root)
    return watch_time_quantiles(i.history, i.videos)


def q_retention_by_join_month(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.affinity import augment_users
    from viewloom.operators.audience import retention_by_join_month
    i = Inputs(spark, root)
    return retention_by_join_month(i.history, augment_users(i.users, i.quotas))


def q_next_category(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.next_view import next_category
    i = Inputs(spark, root)
    return next_category(i.history, i.videos)


def q_trending_forecast(spark: SparkSession, root: str) -> DataFrame:
    from viewloom.operators.trend_forecast import trending_forecast
    return trending_forecast(Inputs(spark, root).history)


def q_audience_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every viewer's segment; the segments' sizes and mean category shares are written beside."""
    from viewloom.operators.segments import audience_segments
    i = Inputs(spark, root)
    viewers, segments = audience_segments(i.history, materialize(i.videos))
    segments.write.parquet(run_folder(spark, "audience_segments"))
    return viewers
