"""Physical plans stay distributed: no Cartesian products or nested-loop joins, and
scans read only the columns they need."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from compare import data_root
from matchday.plans import game, views


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_top_k_per_team_is_cut_before_the_shuffle(spark):
    text = plan_text(views.recent_matches(spark, os.path.join(data_root(), "sf0.01")))
    assert "WindowGroupLimit" in text


def test_season_assignment_reads_no_request_structs(spark):
    from matchday.plans import game

    plan = game.assign_season(spark, os.path.join(data_root(), "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "api_requests" in line]
    assert scans and not any("struct<name" in s or "match:struct" in s or "signup:struct" in s for s in scans)
