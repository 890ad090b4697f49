"""Raw-file deliveries: what is loaded from them, column profiles, and the demo from files and from generated data."""

from __future__ import annotations

import json
import os

import pytest
from viewloom.__main__ import main
from viewloom.plans.delivery import Delivery, load_delivery, profile_columns
from viewloom.session import run_folder
from tests.helpers import local_path

SITE = "http://tubeland.example"


@pytest.fixture
def delivery(tmp_path):
    """Files of 40 users and 60 videos made up for the test; one title has a comma, one user a foreign URL."""
    for kind in ("users", "videos", "quotas", "categories"):
        (tmp_path / kind).mkdir()
    lines = ["," + ",".join(["join_date", "toleration_level"])]
    for u in range(40):
        host = "https://elsewhere.example" if u == 3 else SITE
        lines.append(f"{u},2015-03-04 05:06:07,Ana,Lima,{20 + u},F,Baker,US,1.0,2.0,{u},0.3,0.9,HD,Yoga,{host}/user={u}")
    (tmp_path / "users/a.csv").write_text("\n".join(lines) + "\n")
    videos = ["_c0,video_id,title,country,lat,long,duration_bucket,duration,category,max_available_resolution,posted_on,url"]
    for v in range(60):
        title = '" Left, right "' if v == 0 else f"Video {v}"
        day = f"2020-{1 + v % 12:02}-01 00:00:00"
        videos.append(f"{v},{v},{title},{'US' if v % 2 else 'UK'},1.0,2.0,Short,7.0,Yoga,720p,{day},{SITE}/videoId={v}")
    (tmp_path / "videos/a.csv").write_text("\n".join(videos) + "\n")
    quotas = ["_c0,user_id,views_req_for_user,views_from_low,views_from_mid,views_from_high"]
    (tmp_path / "quotas/a.csv").write_text("\n".join(quotas + [f"{u},{u},10,2,3,5" for u in range(40)]) + "\n")
    items = [{"id": str(i), "snippet": {"title": t}} for i, t in enumerate(("Yoga", "Café Culture", "Shorts"))]
    (tmp_path / "categories/a.json").write_text(json.dumps({"kind": "list", "etag": "e", "items": items}, indent=1))
    return str(tmp_path)


def test_loads_files_and_profiles_columns(spark, delivery):
    tables = load_delivery(spark, Delivery.under(delivery), run_folder(spark, "test_delivery"))
    assert {name: df.count() for name, df in tables.items()} == {
        "users": 39, "videos": 60, "quotas": 40, "category_items": 3}
    assert tables["videos"].where("video_id = 0").first()["title"] == " Left, right "
    tables["nothing"] = tables["users"].where("false").select("first", "age")
    rows = {(r["dataset"], r["column_name"]): tuple(r)[2:] for r in profile_columns(tables).collect()}
    assert rows["users", "first"] == (39, 0, 1, 39 * 3)
    assert rows["category_items", "title"] == (3, 0, 3, 4 + 12 + 6)
    assert rows["category_items", "assignable"] == (3, 3, 0, None)
    assert rows["nothing", "first"] == (0, 0, 0, 0) and rows["nothing", "age"] == (0, 0, 0, None)


def test_demo_from_files_with_settings(spark, delivery, capsys):
    out = run_folder(spark, "test_demo_files")
    assert main(["demo", delivery, "--out", out, "--keep-fraction", "0.9", "--lambda", "2", "--name", "trial",
                 "--user-fraction", "0.5"]) == 0
    assert capsys.readouterr().out.startswith("Predicting watch history.")
    assert os.path.isdir(local_path(f"{out}/model/trial_mis_0.9_lam_2.0_test"))
    assert 0 < spark.read.parquet(f"{out}/history/user").count() < 39
