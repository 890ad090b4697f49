"""Jobs that write: history generation, the viewing-report job and the whole demo."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from viewloom import queries as Q
from viewloom.operators import affinity
from viewloom.plans.demo import run_demo
from viewloom.plans.history_job import run_history_generation
from viewloom.plans.inputs import Inputs
from viewloom.plans.reports_job import run_viewing_reports
from tests.helpers import local_path
from viewloom.session import run_folder


def test_history_generation_writes_all_parts(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.001")
    out = run_folder(spark, "test_history")
    wh = run_history_generation(spark, i.users, i.videos, i.quotas, i.profiles, out)
    picks = affinity.quota_pick(*Q._augmented(spark, f"{data_dir}/sf0.001"))
    assert wh.count() == picks.count() > 0
    assert wh.select("wh_user_id", "wh_video_id").distinct().count() == wh.count()
    assert spark.read.parquet(f"{out}/user").count() == i.users.count()
    assert spark.read.parquet(f"{out}/video").count() == i.videos.count()
    first = sorted(map(tuple, wh.collect()))
    again = run_history_generation(spark, i.users, i.videos, i.quotas, i.profiles, out)
    assert sorted(map(tuple, again.collect())) == first


def test_history_generation_samples_by_key(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.01")
    out = run_folder(spark, "test_history_sample")
    run_history_generation(spark, i.users, i.videos, i.quotas, i.profiles, out,
                           user_fraction=0.5, video_fraction=0.5)
    n_users = spark.read.parquet(f"{out}/user").count()
    assert 0.4 * i.users.count() < n_users < 0.6 * i.users.count()


def test_viewing_report_job_writes_ten_single_files(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.001")
    out = run_folder(spark, "test_reports")
    rows = run_viewing_reports(spark, i.history, i.users, i.videos, i.profiles, out).collect()
    assert {r["report"] for r in rows} == {f"query_{n}" for n in range(1, 11)}
    for n in range(1, 11):
        parts = glob.glob(os.path.join(local_path(out), "statistical", f"query_{n}", "part-*"))
        assert len(parts) == 1
    top = [r for r in rows if r["report"] == "query_1"]
    assert [r["position"] for r in sorted(top, key=lambda r: r["position"])] == list(
        range(1, len(top) + 1))


def test_demo_writes_every_stage(spark, data_dir):
    i = Inputs(spark, f"{data_dir}/sf0.001")
    out = run_folder(spark, "test_demo")
    res = run_demo(spark, i.raw("user_lines"), i.raw("video_catalog"), i.quotas, i.profiles, out)
    for sub in ("clean/users", "clean/videos", "history/user", "history/video", "history/wh",
                "reports/statistical/query_10", "model/demo_mis_1.0_lam_1.0_test",
                "model/result.txt"):
        assert os.path.isdir(os.path.join(local_path(out), sub)), sub
    line = spark.read.text(f"{out}/model/result.txt").first()[0]
    assert line == res["sentence"] and line.startswith("Predicting watch history. Accuracy is ")
    model = f"{out}/model/demo_mis_1.0_lam_1.0_test"
    likelihoods, priors = (spark.read.option("header", "true").csv(f"{model}/{part}")
                           for part in ("likelihoods", "priors"))
    assert likelihoods.columns == ["user_id", "label", "feature", "value", "log_p"]
    viewers = spark.read.parquet(f"{out}/history/wh").agg(F.count_distinct("wh_user_id")).first()[0]
    assert priors.count() == priors.select("user_id").distinct().count() == viewers
    assert priors.join(likelihoods, "user_id", "left_anti").count() == 0
