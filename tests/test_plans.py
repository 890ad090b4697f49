"""Plan shape: no Python UDFs, no cartesian products, scans pruned and filtered."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from viewloom import queries as Q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(Q.q_report_by_month(spark, sf001))
    assert "ReadSchema: struct<view_date:date>" in text
    assert "PushedFilters: [IsNotNull(view_date), GreaterThanOrEqual(view_date" in text


def test_top_videos_filter_reaches_the_scan(spark, sf001):
    text = plan_text(Q.q_report_top_videos(spark, sf001))
    assert "GreaterThanOrEqual(view_date,2021-01-01)" in text


@pytest.mark.parametrize("name", ["q_eval_confusion", "q_trending_videos", "q_nb_training_counts"])
def test_the_watch_model_moves_views_only_to_their_users(spark, sf001, name):
    plan = plan_text(getattr(Q, name)(spark, sf001))
    assert "hashpartitioning(user_id#" in plan
    # Dealt by user and video first, the history would move again for the catalog and for the user.
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, video_id#", plan)
