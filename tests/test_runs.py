"""Whole runs: saved model tables reload unchanged, and the run report
carries every metric with its basis."""

from __future__ import annotations

import re
import tempfile

import pytest

from inkpulse.operators import propensity
from inkpulse.plans import jobs, runs
from inkpulse.plans.context import Derived

from .conftest import data_dir


def test_model_tables_reload_equal(spark):
    path = data_dir("sf0.001")
    store = tempfile.mkdtemp(prefix="runs-store-")
    d = Derived(spark, path)
    counts = {r["table_name"]: r["row_count"] for r in runs.save_model_tables(d, store, "r1").collect()}
    assert set(counts) == set(runs.fitted_tables(d))
    loaded = runs.load_model_tables(spark, store, "r1")
    for name, df in runs.fitted_tables(d).items():
        back = loaded[name]
        assert back.count() == counts[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_rewriting_a_run_replaces_it(spark):
    path = data_dir("odd")
    store = tempfile.mkdtemp(prefix="runs-store-")
    first = runs.model_tables(spark, path, "same", store).collect()
    again = runs.model_tables(spark, path, "same", store).collect()
    assert sorted(first) == sorted(again)


def test_run_report_marks_every_metric(spark):
    path = data_dir("sf0.001")
    report = runs.run_report(spark, path, publish=False).collect()
    assert len(report) == 1
    rec = report[0]
    assert re.fullmatch(r"\d{8}T\d{6}Z-[0-9a-f]{12}", rec["run_id"])
    names = {m["metric"] for m in rec["metrics"]}
    assert {"ranking_content_auc", "ranking_popularity_auc", "audience_auc", "off_policy_ips_value"} <= names
    assert {m["basis"] for m in rec["metrics"]} <= {"logged", "model"}
    basis = {m["metric"]: m["basis"] for m in rec["metrics"]}
    assert basis["off_policy_dr_value"] == "model" and basis["off_policy_ips_value"] == "logged"


def test_parts_of_a_run_share_its_tables(spark, monkeypatch):
    path, made = data_dir("odd"), []
    features = propensity.click_features
    monkeypatch.setattr(propensity, "click_features", lambda *a: made.append(1) or features(*a))
    d = runs.shared_tables(spark, path)
    d.click_model("train")
    for job in (jobs.audience_report, jobs.ranking_report, jobs.dataset_summary, jobs.send_time_report):
        shared = [r.asDict() for r in job(spark, path, d=d).collect()]
        assert len(made) == 1
        alone = [r.asDict() for r in job(spark, path).collect()]
        made[1:] = []
        assert len(shared) == len(alone) and all(a == pytest.approx(b) for a, b in zip(shared, alone))


def test_settings_hash_is_stable():
    a = runs.settings_hash({"seed": 1, "k": 5})
    assert a == runs.settings_hash({"k": 5, "seed": 1}) and len(a) == 12
    assert a != runs.settings_hash({"seed": 2, "k": 5})
