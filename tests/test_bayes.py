"""The watch model on the hand-sized fixture and against the brute-force statement."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.helpers import assert_same_rows, norm_rows
from viewloom import queries as Q
from viewloom.operators import bayes, evaluation
from viewloom.operators import history as history_module
from viewloom.plans.experiment import Setting, evaluate, run_experiment, threshold_sweep

EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def fixture(spark):
    # Users, videos and views made up for the test (a six-video catalog).
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    vids = [(1, "US", "short", "Music", "720p", 1546300800),
            (2, "US", "lengthy", "Music", "1080p", 1559347200),
            (3, "UK", "short", "Gaming", "720p", 1577836800),
            (4, "UK", "tiring", "Gaming", "480p", 1600000000),
            (5, "US", "short", "Music", "720p", 1600000001),
            (6, "UK", "tiring", "Gaming", "480p", 1606780800)]
    videos = spark.createDataFrame(
        [(v, c, b, cat, r, EPOCH + dt.timedelta(seconds=s)) for v, c, b, cat, r, s in vids],
        "video_id bigint, country string, duration_bucket string, category string, "
        "max_available_resolution string, posted_on timestamp")
    history = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 5), (2, 4), (2, 4), (2, 5)], "wh_user_id bigint, wh_video_id bigint")
    return history, users, videos


def test_fixture_scores(fixture):
    scored = bayes.scored_profiles(*fixture)
    rows = {(r["user_id"], r["category"]): r for r in scored.collect()}
    assert set(rows) == {(1, "Music"), (1, "Gaming"), (2, "Music"), (2, "Gaming")}
    assert rows[(1, "Music")]["p_watch"] == pytest.approx(0.575364, abs=1e-6)
    assert rows[(1, "Music")]["p_not"] == pytest.approx(-1.386294, abs=1e-6)
    assert rows[(1, "Gaming")]["p_watch"] == pytest.approx(-4.394449, abs=1e-6)
    assert rows[(1, "Gaming")]["p_not"] == pytest.approx(0.810930, abs=1e-6)
    assert rows[(2, "Music")]["p_watch"] == 0 and rows[(2, "Music")]["p_not"] == 0
    assert rows[(2, "Gaming")]["p_not"] == pytest.approx(-3.008155, abs=1e-6)
    assert rows[(1, "Music")]["percent"] == 0.5 and rows[(1, "Music")]["watched"] == 1
    preds = {(r["user_id"], r["category"]): r["pred"] for r in bayes.predict(scored).collect()}
    assert preds == {(1, "Music"): 1, (1, "Gaming"): 0, (2, "Music"): 0, (2, "Gaming"): 1}


def test_fixture_metrics_and_threshold(spark, fixture):
    history, users, videos = fixture
    scored = bayes.scored_profiles(history, users, videos)
    at0 = evaluate(spark, scored, history, users, videos, 0.0)
    assert (at0["accuracy"], at0["precision"], at0["recall"]) == (0.5, 0.5, 0.5)
    assert at0["trending_overlap"] == 0.01 and at0["n_scored"] == 4
    sweep = {r["threshold"]: r for r in threshold_sweep(history, users, videos).collect()}
    assert sweep[0.1]["accuracy"] == 0.75 and sweep[0.1]["recall"] == 1.0
    assert sweep[0.1]["precision"] == pytest.approx(2 / 3)


def test_laplace_probabilities_sum_to_one(fixture):
    counts = bayes.training_counts(*fixture)
    rows = bayes.likelihood_rows(bayes.with_log_likelihoods(counts, 1.0, laplace=True)).collect()
    sums = {}
    for r in rows:
        key = (r["user_id"], r["label"], r["feature"])
        sums[key] = sums.get(key, 0.0) + math.exp(r["log_p"])
    assert sums and all(abs(s - 1) < 1e-9 for s in sums.values())


def test_profile_scores_match_per_feature_sums(spark):
    # Likelihood rows of two users; user 2 has a missing label-1 likelihood and
    # one profile has no country, so its country term adds nothing.
    wide = spark.createDataFrame([
        (1, "country", "US", -1.0, -2.0), (1, "country", "DE", -1.5, -2.5),
        (1, "duration_bucket", "short", -0.1, -0.2), (1, "duration_bucket", "long", -0.3, -0.4),
        (1, "category", "Music", -0.5, -0.6), (1, "max_available_resolution", "1080p", -0.7, -0.8),
        (2, "country", "US", None, -3.0), (2, "country", "DE", -2.0, -3.5),
        (2, "duration_bucket", "short", -0.2, -0.3), (2, "duration_bucket", "long", -0.4, None),
        (2, "category", "Music", -0.6, -0.7), (2, "max_available_resolution", "1080p", -0.9, -1.0),
    ], "user_id int, feature string, value string, log_p1 double, log_p0 double")
    profiles = spark.createDataFrame([
        ("US", "short", "Music", "1080p", 4), ("DE", "long", "Music", "1080p", 1),
        (None, "long", "Music", "1080p", 2), ("US", "short", "Music", None, 1),
    ], "country string, duration_bucket string, category string, "
       "max_available_resolution string, n_videos long")
    lik = {(r["user_id"], r["feature"], r["value"]): (r["log_p1"], r["log_p0"])
           for r in wide.collect()}
    want = {}
    for user in (1, 2):
        for p in profiles.collect():
            terms = [lik.get((user, f, p[f]), (None, None)) for f in bayes.PROFILE]
            want[(user, *[p[f] for f in bayes.PROFILE])] = (
                sum(t[0] or 0.0 for t in terms), sum(t[1] or 0.0 for t in terms))
    got = {(r["user_id"], *[r[f] for f in bayes.PROFILE]): (r["p_watch"], r["p_not"])
           for r in bayes.profile_scores(wide, profiles).collect()}
    assert got.keys() == want.keys()
    for key, (w, n) in want.items():
        assert got[key] == (pytest.approx(w), pytest.approx(n))


@pytest.mark.parametrize("setting", [{}, {"lam": 0.0}, {"laplace": True}, {"leak_free": True}], ids=str)
def test_predictions_added_up_equal_those_of_single_users(spark, fixture, setting):
    history, users, videos = fixture
    # Made up for the test: a video without a country, and a user who watched as often as there are videos.
    videos = videos.union(videos.where("video_id = 6").selectExpr("7L", "null", *videos.columns[2:]))
    history = history.union(spark.createDataFrame([(3, 6)] * 7, history.schema))
    thresholds = [0.0, 0.1, 5.0]
    added = bayes.predicted_profiles(history, users, videos, thresholds=thresholds, **setting)
    # Each task adds its users up, so no row stands for a single user and profile once users agree.
    assert added.where("users > 1").count() and not added.where("users = 0").count()
    scored = bayes.scored_profiles(history, users, videos, **setting)
    for threshold in thresholds:
        got = bayes.profile_summary(added.where(added.threshold == threshold))
        assert norm_rows(got.collect()) == norm_rows(bayes.profile_summary(bayes.predict(scored, threshold)).collect())


def test_empty_denominators_give_null(spark):
    conf = spark.createDataFrame([(0, 0, 0, 0, 3)], "tp long, fp long, fn long, tn long, "
                                                    "n_unscored long")
    row = bayes.with_metrics(conf).first()
    assert row["accuracy"] is None and row["precision"] is None and row["recall"] is None


def test_metrics_sentence_format():
    line = evaluation.metrics_sentence(0.5, None, 1 / 3, 0.16)
    assert line == ("Predicting watch history. Accuracy is 0.5, precision is null, recall is "
                    "0.33333333333333331. Predicting trending. Accuracy is 0.16")


@pytest.mark.parametrize("name, sql", [
    ("nb_temporal_split", bayes.NB_TEMPORAL_SPLIT_SQL),
    ("nb_feature_grid", bayes.NB_FEATURE_GRID_SQL),
    ("nb_priors", bayes.NB_PRIORS_SQL),
    ("nb_training_counts", bayes.NB_TRAINING_COUNTS_SQL),
    ("nb_likelihoods", bayes.NB_LIKELIHOODS_SQL),
    ("nb_laplace", bayes.NB_LAPLACE_SQL),
    ("eval_confusion", bayes.EVAL_CONFUSION_SQL),
    ("trending_videos", bayes.TRENDING_VIDEOS_SQL),
    ("nb_experiment", bayes.NB_EXPERIMENT_SQL),
    ("nb_leak_free", bayes.NB_LEAK_FREE_SQL),
    ("nb_threshold_sweep", bayes.NB_THRESHOLD_SWEEP_SQL),
])
def test_against_brute_force_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(Q, f"q_{name}")(spark, sf001), duck_sf001, sql)


def test_leak_free_model_ignores_users_without_training_views(spark, fixture):
    history, users, videos = fixture
    # User 3 watched only a test video, so the leak-free model has no prior for them.
    more = history.union(spark.createDataFrame([(3, 6)], history.schema))
    result = run_experiment(spark, more, users, videos, Setting(leak_free=True))
    assert result["n_actual"] == 1 and run_experiment(spark, more, users, videos)["n_actual"] == 2


def test_what_a_task_gathers_does_not_grow_with_the_history(spark, fixture, monkeypatch):
    history, users, videos = fixture
    monkeypatch.setattr(history_module, "VIEWS_PER_TASK", 3)
    many = history.union(history).union(history).union(history).union(history).union(history)
    watched = bayes.watched_profiles(many, videos, bayes.test_profiles(videos))
    assert watched.rdd.getNumPartitions() == 12
    counts = {r["user_id"]: r for r in bayes.user_counts(many, users, videos).collect()}
    # A user is one row, with an item for each of the catalog's ten values, also without any views.
    assert {u: (r["pos_total"], r["kept_train_total"], len(r["pos_cnt"]), sum(r["pos_cnt"])) for u, r in counts.items()} == \
        {1: (3, 2, 10, 12), 2: (2, 1, 10, 8), 3: (0, 0, 10, 0)}


def test_stored_likelihoods_are_compressed(spark, fixture, tmp_path):
    run_experiment(spark, *fixture, out=f"{tmp_path}/model")
    stored = spark.read.option("header", "true").csv(f"{tmp_path}/model/{Setting().scores_folder}/likelihoods")
    assert stored.inputFiles() and all(f.endswith(".csv.gz") for f in stored.inputFiles())
    want = bayes.likelihood_rows(bayes.with_log_likelihoods(bayes.training_counts(*fixture)))
    assert stored.count() == want.count()
