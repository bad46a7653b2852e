"""Graph and schedule queries on the odd tables against plain-Python brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from slackline.plans import schedule
from tests import graph_reference as ref
from tests.conftest import data_dir


def _frame(d, name):
    df = pd.read_parquet(f"{d}/{name}.parquet")
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].where(~np.isnan(df[c]), None)
    return df


def _side(d, tasks, deps):
    t = _frame(d, tasks)
    e = _frame(d, deps)
    nodes = defaultdict(set)
    for p, k in zip(t.project_id, t.task_id):
        nodes[int(p)].add(int(k))
    edges = defaultdict(set)
    for p, a, b in zip(e.project_id, e.pred_task_id, e.succ_task_id):
        if pd.isna(a) or pd.isna(b):
            continue
        a, b, p = int(a), int(b), int(p)
        if a in nodes[p] and b in nodes[p]:
            edges[p].add((a, b))
    return t, e, nodes, edges


@pytest.fixture(scope="module")
def odd():
    d = data_dir("odd")
    return d, _side(d, "task_inputs", "dependency_inputs"), _side(d, "tasks", "dependencies")


def _durations(d, nodes, edges):
    s = _frame(d, "scenarios").drop_duplicates(["project_id", "scenario_id", "task_id"])
    per = defaultdict(dict)
    for p, sc, k, v in zip(s.project_id, s.scenario_id, s.task_id, s.duration_days):
        per[(int(p), int(sc))][int(k)] = max(1.0, float(v))
    return per


def test_cycle_audit(spark, odd):
    d, scoring, history = odd
    got = {(r.side, r.project_id, r.task_id): r.on_cycle for r in schedule.cycle_audit(spark, d).collect()}
    want = {}
    for side, (_, _, nodes, edges) in (("scoring", scoring), ("history", history)):
        for p in nodes:
            on, cyc = ref.classify(nodes[p], edges[p])
            for k in cyc:
                want[(side, p, k)] = k in on
    assert got == want


def test_earliest_finish_and_makespans(spark, odd):
    d, (t, e, nodes, edges), _ = odd
    per = _durations(d, nodes, edges)
    got = {(r.project_id, r.scenario_id, r.task_id): (r.start, r.finish) for r in schedule.earliest_finish(spark, d).collect()}
    spans = defaultdict(list)
    want = {}
    for (p, sc), dur in per.items():
        if p not in nodes:
            continue
        times = ref.finishes(nodes[p], edges[p], defaultdict(lambda: 1.0, {k: dur.get(k, 1.0) for k in nodes[p]}))
        for k, (start, finish, _) in times.items():
            want[(p, sc, k)] = (start, finish)
        if times:
            spans[p].append(max(f for _, f, _ in times.values()))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)
    risk = {r.project_id: r for r in schedule.makespan_risk(spark, d).collect()}
    for p, vals in spans.items():
        r = risk[p]
        assert r.scenarios == len(vals)
        assert r.mean == pytest.approx(np.mean(vals))
        assert r.p50 == pytest.approx(np.percentile(vals, 50))
        assert r.p95 == pytest.approx(np.percentile(vals, 95))
    approx = {r.project_id: r for r in schedule.makespan_quantiles_approx(spark, d).collect()}
    for p, vals in spans.items():
        v = sorted(vals)
        n = len(v)
        for q, x in ((0.5, approx[p].p50), (0.95, approx[p].p95)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_critical_tasks_laws(spark, odd):
    d = odd[0]
    crit = schedule.critical_tasks(spark, d)
    assert crit.where("slack < 0").count() == 0
    per_scenario = crit.groupBy("project_id", "scenario_id").agg({"critical": "max"}).collect()
    assert all(r[2] for r in per_scenario)


def test_point_makespan(spark, odd):
    d, (t, e, nodes, edges), _ = odd
    dur = defaultdict(lambda: 1.0)
    for p, k, pl, ac in zip(t.project_id, t.task_id, t.planned_duration_days, t.actual_duration_days):
        if pl is None or pd.isna(pl):
            v = 1.0
        else:
            delay = 0.0 if ac is None or pd.isna(ac) else ac - pl
            v = max(1.0, pl + delay)
        dur[(int(p), int(k))] = max(dur.get((int(p), int(k)), v), v) if (int(p), int(k)) in dur else v
    got = {r.project_id: (r.tasks, r.makespan) for r in schedule.point_makespan(spark, d).collect()}
    for p in nodes:
        times = ref.finishes(nodes[p], edges[p], {k: dur[(p, k)] for k in nodes[p]})
        if times:
            assert got[p][0] == len(times)
            assert got[p][1] == pytest.approx(max(f for _, f, _ in times.values()))
        else:
            assert p not in got


def test_project_forecast_leaves_out_cyclic_projects(spark, odd):
    d, (_, _, nodes, edges), _ = odd
    got = {r.project_id for r in schedule.project_makespan_forecast(spark, d).collect()}
    cyclic = {p for p in nodes if ref.classify(nodes[p], edges[p])[1]}
    with_scenarios = set(_frame(d, "scenarios").project_id.astype(int))
    assert got == (with_scenarios & set(nodes)) - cyclic


def test_risk_ranking_order(spark, odd):
    d = odd[0]
    ranked = schedule.project_risk_ranking(spark, d).collect()
    risk = sorted(((-r.risk, r.project_id) for r in schedule.makespan_risk(spark, d).collect()))[:20]
    assert [(r.rank, r.project_id) for r in ranked] == [(i + 1, p) for i, (_, p) in enumerate(risk)]


def test_critical_path_frequency(spark, odd):
    d, (t, e, nodes, edges), _ = odd
    per = _durations(d, nodes, edges)
    want = defaultdict(lambda: [0, 0, 0.0])
    for (p, sc), dur in per.items():
        if p not in nodes:
            continue
        times = ref.finishes(nodes[p], edges[p], defaultdict(lambda: 1.0, {k: dur.get(k, 1.0) for k in nodes[p]}))
        for k, (_, finish, late) in times.items():
            c = want[(p, k)]
            c[0] += 1
            c[1] += abs(late - finish) <= 1e-9
            c[2] += late - finish
    got = {(r.project_id, r.task_id): r for r in schedule.critical_path_frequency(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (n, crit, slack) in want.items():
        r = got[k]
        assert (r.scenarios, r.critical_scenarios) == (n, crit)
        assert r.critical_share == pytest.approx(crit / n)
        assert r.mean_slack == pytest.approx(slack / n, abs=1e-9)


def test_both_sides_run_and_errors_reach_the_caller(spark, odd):
    d = odd[0]
    sizes = schedule.on_both_sides(spark, d, lambda side, g: (side, g.nodes.count()))
    assert sizes["history"] == ("history", len({(p, k) for p, ks in odd[2][2].items() for k in ks}))
    assert sizes["scoring"] == ("scoring", len({(p, k) for p, ks in odd[1][2].items() for k in ks}))

    def fail_on_scoring(side, g):
        if side == "scoring":
            raise ValueError("scoring side failed")
        return g.nodes.count()

    with pytest.raises(ValueError, match="scoring side failed"):
        schedule.on_both_sides(spark, d, fail_on_scoring)
