"""Reference SQL for the queries whose result plain SQL can state.

Each constant is a DuckDB query over the input tables registered as views
under their own names.  They are independent restatements of what the
DataFrame queries compute, used to check them; they are not used to run
anything.  A task key with several differing rows takes the attributes of
its smallest row (delay, then planned days, nulls first), the choice the
DataFrame code makes.
"""

from __future__ import annotations


def _nn(c: str) -> str:
    """NaN as null."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_HISTORY_ATTRS = f"""
attrs AS (
  SELECT project_id, task_id,
         first(d ORDER BY d NULLS FIRST, p NULLS FIRST) AS delay,
         first(p ORDER BY d NULLS FIRST, p NULLS FIRST) AS planned
  FROM (SELECT project_id, task_id, {_nn('task_delay_days')} AS d, {_nn('planned_duration_days')} AS p
        FROM tasks WHERE project_id IS NOT NULL AND task_id IS NOT NULL)
  GROUP BY project_id, task_id
)"""

_SCORING_ATTRS = f"""
attrs AS (
  SELECT project_id, task_id,
         first(d ORDER BY d NULLS FIRST, p NULLS FIRST) AS delay,
         first(p ORDER BY d NULLS FIRST, p NULLS FIRST) AS planned
  FROM (SELECT project_id, task_id,
               {_nn('actual_duration_days')} - {_nn('planned_duration_days')} AS d,
               {_nn('planned_duration_days')} AS p
        FROM task_inputs WHERE project_id IS NOT NULL AND task_id IS NOT NULL)
  GROUP BY project_id, task_id
)"""


def _wide(edges: str, count_all: bool) -> str:
    count = "count(*)" if count_all else "count(e.pred_task_id)"
    return f"""
grouped AS (
  SELECT e.project_id, e.succ_task_id, {count} AS num_predecessors,
         list({{'pred_task_id': e.pred_task_id, 'pred_task_delay_days': a.delay,
                'pred_task_planned_days': a.planned}}
              ORDER BY e.pred_task_id, a.delay NULLS FIRST, a.planned NULLS FIRST)
           FILTER (WHERE e.pred_task_id IS NOT NULL) AS predecessors
  FROM {edges} e
  LEFT JOIN attrs a ON a.project_id = e.project_id AND a.task_id = e.pred_task_id
  WHERE e.project_id IS NOT NULL AND e.succ_task_id IS NOT NULL
  GROUP BY e.project_id, e.succ_task_id
  HAVING count(e.pred_task_id) > 0
),
wide AS (
  SELECT g.project_id, g.succ_task_id, s.delay AS succ_task_delay_days,
         s.planned AS succ_task_planned_days, CAST(g.num_predecessors AS BIGINT) AS num_predecessors,
         g.predecessors
  FROM grouped g LEFT JOIN attrs s ON s.project_id = g.project_id AND s.task_id = g.succ_task_id
)"""


TRAIN_WIDE = f"WITH {_HISTORY_ATTRS}, {_wide('dependencies', True)}"
SCORE_WIDE = f"WITH {_SCORING_ATTRS}, {_wide('dependency_inputs', False)}"

TRAINING_TABLE = TRAIN_WIDE + "\nSELECT * FROM wide"
SCORING_TABLE = SCORE_WIDE + "\nSELECT * FROM wide"

FAN_IN_HISTOGRAM = TRAIN_WIDE + """
SELECT num_predecessors, CAST(count(*) AS BIGINT) AS tasks FROM wide GROUP BY 1 ORDER BY 1"""

ROW_COUNTS = TRAIN_WIDE + f"""
SELECT 'dependencies' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS BIGINT) AS null_targets FROM dependencies
UNION ALL
SELECT 'tasks', count(*), count(*) FILTER (WHERE {_nn('task_delay_days')} IS NULL) FROM tasks
UNION ALL
SELECT 'training_table', count(*), count(*) FILTER (WHERE succ_task_delay_days IS NULL) FROM wide"""


def _moments(wide_sql: str, with_std: bool) -> str:
    measures = [
        ("succ_task_delay_days", "succ_task_delay_days"),
        ("succ_task_planned_days", "succ_task_planned_days"),
        ("pred_task_delay_days_1", "predecessors[1].pred_task_delay_days"),
        ("pred_task_planned_days_1", "predecessors[1].pred_task_planned_days"),
    ]
    parts = []
    for name, expr in measures:
        std = f", stddev_samp({expr}) AS stddev" if with_std else ""
        parts.append(f"SELECT '{name}' AS measure, CAST(count({expr}) AS BIGINT) AS non_null, avg({expr}) AS mean{std} FROM wide")
    return wide_sql + "\n" + "\nUNION ALL\n".join(parts)


DELAY_MOMENTS = _moments(TRAIN_WIDE, True)
DELAY_COVERAGE = _moments(SCORE_WIDE, False) + f"""
UNION ALL
SELECT 'derived_delay', CAST(count(x) AS BIGINT), avg(x)
FROM (SELECT {_nn('actual_duration_days')} - {_nn('planned_duration_days')} AS x FROM task_inputs)"""

TARGET_SUMMARY = TRAIN_WIDE + """
SELECT CAST(count(*) AS BIGINT) AS rows, avg(succ_task_delay_days) AS mean,
       stddev_samp(succ_task_delay_days) AS stddev, min(succ_task_delay_days) AS min,
       max(succ_task_delay_days) AS max
FROM wide WHERE succ_task_delay_days IS NOT NULL"""

_STAND_IN = "(0.5 * coalesce(predecessors[1].pred_task_delay_days, 0) + 0.125 * coalesce(succ_task_planned_days, 0))"

PREDICTION_SUMMARY = SCORE_WIDE + f"""
SELECT CAST(count(*) AS BIGINT) AS rows, avg(p) AS mean, stddev_pop(p) AS stddev, min(p) AS min, max(p) AS max
FROM (SELECT {_STAND_IN} AS p FROM wide)"""

REGRESSION_METRICS = TRAIN_WIDE + f"""
, scored AS (
  SELECT CASE WHEN substr(md5('42:' || project_id || ':' || succ_task_id), 1, 8) < '33333333'
              THEN 'validation' ELSE 'train' END AS split,
         succ_task_delay_days AS y, {_STAND_IN} AS p
  FROM wide WHERE succ_task_delay_days IS NOT NULL
), agg AS (
  SELECT split, count(*) AS rows, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
         sum((p - y) * (p - y)) AS sse, var_pop(y) * count(*) AS sst
  FROM scored GROUP BY split
)
SELECT split, CAST(rows AS BIGINT) AS rows, mae, rmse,
       CASE WHEN rows <= 1 THEN NULL
            WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM agg"""

HOLDOUT_METRICS = SCORE_WIDE + f"""
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(succ_task_delay_days) AS BIGINT) AS labelled,
       avg(abs(p - succ_task_delay_days)) AS mae,
       sqrt(avg((p - succ_task_delay_days) * (p - succ_task_delay_days))) AS rmse
FROM (SELECT *, {_STAND_IN} AS p FROM wide)"""

PREVIEW_ROWS = TRAIN_WIDE + """
SELECT CAST(row_number() OVER (ORDER BY project_id, succ_task_id) AS BIGINT) AS rank, project_id, succ_task_id,
       predecessors[1].pred_task_id AS pred_task_id_1,
       predecessors[1].pred_task_delay_days AS pred_task_delay_days_1,
       predecessors[1].pred_task_planned_days AS pred_task_planned_days_1,
       predecessors[2].pred_task_id AS pred_task_id_2,
       predecessors[2].pred_task_delay_days AS pred_task_delay_days_2,
       predecessors[2].pred_task_planned_days AS pred_task_planned_days_2
FROM wide ORDER BY project_id, succ_task_id LIMIT 5"""


def _calendar(side: str, table: str) -> str:
    return f"""
SELECT '{side}' AS side, project_id, task_id, CAST(month(d) AS INTEGER) AS month,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(isodow(d) - 1 AS INTEGER) AS weekday,
       CAST(d - min(d) OVER (PARTITION BY project_id) AS INTEGER) AS start_offset_days
FROM (SELECT project_id, task_id, min(planned_start_date) AS d FROM {table}
      WHERE project_id IS NOT NULL AND task_id IS NOT NULL GROUP BY 1, 2)"""


CALENDAR_FEATURES = _calendar("history", "tasks") + "\nUNION ALL" + _calendar("scoring", "task_inputs")


def _label(side: str, table: str) -> str:
    return f"""
SELECT '{side}' AS side, project_id, task_id, task_label,
       CAST(length(task_label) AS BIGINT) AS label_length,
       CAST(len(regexp_extract_all(task_label, '\\S+')) AS BIGINT) AS word_count
FROM (SELECT DISTINCT project_id, task_id, task_label FROM {table})"""


LABEL_TEXT_FEATURES = _label("history", "tasks") + "\nUNION ALL" + _label("scoring", "task_inputs")

ENCODE_CATEGORIES = """
WITH crew AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT lower(trim(crew_name)) AS v FROM tasks WHERE crew_name IS NOT NULL)
), region AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT lower(trim(region)) AS v FROM tasks WHERE region IS NOT NULL)
), rows AS (SELECT DISTINCT project_id, task_id, crew_name, region FROM task_inputs)
SELECT r.project_id, r.task_id, r.crew_name, r.region,
       coalesce(c.code, (SELECT count(*) FROM crew)) AS crew_code,
       coalesce(g.code, (SELECT count(*) FROM region)) AS region_code
FROM rows r
LEFT JOIN crew c ON c.v = lower(trim(r.crew_name))
LEFT JOIN region g ON g.v = lower(trim(r.region))"""

STANDARD_SCALE = f"""
WITH s AS (SELECT avg(x) AS m, stddev_pop(x) AS sd FROM (SELECT {_nn('planned_duration_days')} AS x FROM tasks)),
rows AS (SELECT DISTINCT project_id, task_id, {_nn('planned_duration_days')} AS planned_duration_days FROM task_inputs)
SELECT project_id, task_id, planned_duration_days,
       CASE WHEN planned_duration_days IS NULL THEN NULL
            WHEN s.sd = 0 THEN 0.0 ELSE (planned_duration_days - s.m) / s.sd END AS planned_z
FROM rows, s"""

CREW_DELAY_PROFILE = f"""
SELECT lower(trim(crew_name)) AS crew, CAST(count(*) AS BIGINT) AS tasks, avg(d) AS mean_delay,
       stddev_samp(d) AS stddev_delay, avg(CASE WHEN d > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT DISTINCT project_id, task_id, task_label, crew_name, region, planned_start_date,
             {_nn('planned_duration_days')} AS p, {_nn('actual_duration_days')} AS a, {_nn('task_delay_days')} AS d
      FROM tasks)
WHERE d IS NOT NULL GROUP BY 1"""

ROOT_DELAY_BASELINE = f"""
WITH m AS (SELECT coalesce(avg({_nn('task_delay_days')}), 0.0) AS v FROM tasks)
SELECT DISTINCT t.project_id, t.task_id, m.v AS pred_task_delay_days
FROM task_inputs t, m
WHERE NOT EXISTS (SELECT 1 FROM dependency_inputs e WHERE e.project_id = t.project_id
                  AND e.succ_task_id = t.task_id AND e.pred_task_id IS NOT NULL)"""

_SCORING_GRAPH = """
WITH nodes AS (SELECT DISTINCT project_id, task_id FROM task_inputs WHERE project_id IS NOT NULL AND task_id IS NOT NULL),
edges AS (
  SELECT DISTINCT e.project_id, e.pred_task_id, e.succ_task_id FROM dependency_inputs e
  JOIN nodes a ON a.project_id = e.project_id AND a.task_id = e.pred_task_id
  JOIN nodes b ON b.project_id = e.project_id AND b.task_id = e.succ_task_id
)"""

TASK_ROLES = _SCORING_GRAPH + """
SELECT project_id, task_id, in_degree, out_degree, in_degree = 0 AS is_root,
       in_degree = 0 AND out_degree = 0 AS is_isolated
FROM (
  SELECT n.project_id, n.task_id,
         CAST((SELECT count(*) FROM edges e WHERE e.project_id = n.project_id AND e.succ_task_id = n.task_id) AS BIGINT) AS in_degree,
         CAST((SELECT count(*) FROM edges e WHERE e.project_id = n.project_id AND e.pred_task_id = n.task_id) AS BIGINT) AS out_degree
  FROM nodes n
)"""

DURATION_ESTIMATES = f"""
SELECT project_id, task_id, planned_duration_days, actual_duration_days,
       CASE WHEN planned_duration_days IS NULL THEN NULL
            ELSE greatest(1.0, planned_duration_days + coalesce(actual_duration_days - planned_duration_days, 0)) END AS duration,
       CASE WHEN planned_duration_days IS NULL THEN NULL
            ELSE greatest(1.0, 0.2 * abs(coalesce(actual_duration_days - planned_duration_days, 0)) + 0.1 * planned_duration_days) END AS spread
FROM (SELECT DISTINCT project_id, task_id, {_nn('planned_duration_days')} AS planned_duration_days,
             {_nn('actual_duration_days')} AS actual_duration_days FROM task_inputs)"""

_INGESTED = f"""
WITH one AS (
  SELECT report_id, first(project_id) AS project_id, first(task_id) AS task_id, first(reported_at) AS reported_at,
         first(received_at) AS received_at, lower(trim(first(status))) AS status,
         first({_nn('percent_complete')}) AS percent_complete, first({_nn('actual_duration_days')}) AS actual_duration_days,
         first(remarks) AS remarks
  FROM task_reports WHERE report_id IS NOT NULL GROUP BY report_id
), known AS (
  SELECT DISTINCT project_id, task_id FROM tasks UNION SELECT DISTINCT project_id, task_id FROM task_inputs
), ingested AS (
  SELECT o.*,
         (o.status IN ('started', 'in_progress', 'on_hold', 'finished')
          AND k.task_id IS NOT NULL
          AND (o.percent_complete IS NULL OR o.percent_complete BETWEEN 0 AND 100)
          AND (o.actual_duration_days IS NULL OR o.status = 'finished')) AS is_valid
  FROM one o LEFT JOIN known k ON k.project_id = o.project_id AND k.task_id = o.task_id
)"""

INGEST_TASK_REPORTS = _INGESTED + "\nSELECT * FROM ingested"

_LATEST = """
latest AS (
  SELECT project_id, task_id,
         arg_max_null(status, (reported_at, report_id)) AS status,
         arg_max_null(percent_complete, (reported_at, report_id)) AS percent_complete,
         max(reported_at) AS reported_at,
         arg_max_null(actual_duration_days, (reported_at, report_id)) FILTER (WHERE status = 'finished') AS actual_duration_days,
         CAST(count(DISTINCT report_id) AS BIGINT) AS reports
  FROM ingested WHERE is_valid GROUP BY project_id, task_id
)"""

LATEST_TASK_STATUS = _INGESTED + ", " + _LATEST + "\nSELECT * FROM latest"

MERGE_REPORTED_ACTUALS = _INGESTED + ", " + _LATEST + f"""
SELECT t.project_id, t.task_id, {_nn('t.planned_duration_days')} AS planned_duration_days,
       coalesce(l.actual_duration_days, {_nn('t.actual_duration_days')}) AS actual_duration_days
FROM task_inputs t LEFT JOIN latest l ON l.project_id = t.project_id AND l.task_id = t.task_id"""


def _dupes(side: str, table: str, cols: str) -> str:
    return f"""
SELECT '{side}' AS side, project_id, task_id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} x
              WHERE x.project_id = t.project_id AND x.task_id = t.task_id)) AS BIGINT) AS variants
FROM {table} t WHERE project_id IS NOT NULL AND task_id IS NOT NULL
GROUP BY project_id, task_id HAVING count(*) > 1"""


_TASK_COLS = (
    "project_id, task_id, task_label, crew_name, region, planned_start_date, "
    + ", ".join(_nn(c) for c in ("planned_duration_days", "actual_duration_days"))
)
DUPLICATE_TASK_KEYS = (
    _dupes("history", "tasks", _TASK_COLS + ", " + _nn("task_delay_days"))
    + "\nUNION ALL"
    + _dupes("scoring", "task_inputs", _TASK_COLS)
)


def _orphans(name: str, expected: str | None) -> str:
    wrong = "0" if expected is None else f"count(*) FILTER (WHERE p.cohort IS NOT NULL AND p.cohort <> '{expected}')"
    return f"""
SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE p.project_id IS NULL) AS BIGINT) AS unknown_project,
       CAST({wrong} AS BIGINT) AS wrong_cohort
FROM {name} t LEFT JOIN projects p ON p.project_id = t.project_id"""


ORPHAN_ROWS = "\nUNION ALL".join(
    _orphans(n, c)
    for n, c in (
        ("tasks", "history"),
        ("dependencies", "history"),
        ("task_inputs", "scoring"),
        ("dependency_inputs", "scoring"),
        ("scenarios", "scoring"),
        ("task_reports", None),
    )
)

PREDECESSOR_RANK = """
SELECT project_id, pred_task_id, succ_task_id,
       CAST(row_number() OVER (PARTITION BY project_id, succ_task_id ORDER BY pred_task_id NULLS LAST) AS BIGINT) AS pred_rank
FROM dependencies WHERE project_id IS NOT NULL AND succ_task_id IS NOT NULL"""

REPORT_LATENCY_PROFILE = """
WITH r AS (SELECT report_id, min(project_id) AS project_id, min(task_id) AS task_id,
                  min(reported_at) AS reported_at, min(received_at) AS received_at, count(*) AS copies
           FROM task_reports WHERE report_id IS NOT NULL GROUP BY report_id),
k AS (SELECT project_id, task_id, lower(trim(crew_name)) AS crew FROM tasks
      WHERE project_id IS NOT NULL AND task_id IS NOT NULL
      UNION ALL
      SELECT project_id, task_id, lower(trim(crew_name)) AS crew FROM task_inputs
      WHERE project_id IS NOT NULL AND task_id IS NOT NULL),
c AS (SELECT project_id, task_id, min(crew) AS crew FROM k GROUP BY project_id, task_id),
l AS (SELECT c.crew, CAST(date_trunc('month', r.reported_at) AS DATE) AS month, r.copies,
             epoch_us(r.received_at) - epoch_us(r.reported_at) AS us
      FROM r LEFT JOIN c ON c.project_id = r.project_id AND c.task_id = r.task_id)
SELECT crew, month, CAST(count(*) AS BIGINT) AS reports, CAST(sum(copies - 1) AS BIGINT) AS resent_copies,
       CAST(sum(us) AS DOUBLE) / count(*) / 3600000000.0 AS mean_latency_hours,
       max(us) / 3600000000.0 AS max_latency_hours,
       CAST(count(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS late_reports,
       avg(CASE WHEN us > 86400000000 THEN 1.0 ELSE 0.0 END) AS late_share
FROM l GROUP BY crew, month"""

CREW_REPORT_BACKLOG = """
WITH r AS (SELECT DISTINCT ON (report_id) report_id, project_id, task_id, CAST(reported_at AS DATE) AS made,
                  CAST(received_at AS DATE) AS day FROM task_reports),
k AS (SELECT project_id, task_id, lower(trim(crew_name)) AS crew FROM tasks
      UNION ALL SELECT project_id, task_id, lower(trim(crew_name)) AS crew FROM task_inputs),
c AS (SELECT project_id, task_id, min(crew) AS crew FROM k GROUP BY project_id, task_id)
SELECT crew, day, count(*) AS received, count(*) FILTER (WHERE made < day) AS made_earlier
FROM r LEFT JOIN c USING (project_id, task_id) GROUP BY crew, day"""

def _due_edges(side: str, edges: str, tasks: str) -> str:
    return f"""
SELECT '{side}' AS side, e.*, s.due_date, p.planned
FROM (SELECT DISTINCT project_id, pred_task_id, succ_task_id FROM {edges}) e
JOIN (SELECT project_id, task_id, min(planned_start_date) AS due_date FROM {tasks} GROUP BY ALL) s
  ON s.project_id = e.project_id AND s.task_id = e.succ_task_id
JOIN (SELECT project_id, task_id, max({_nn('planned_duration_days')}) AS planned FROM {tasks} GROUP BY ALL) p
  ON p.project_id = e.project_id AND p.task_id = e.pred_task_id"""


PREDECESSOR_STATE_AT_START = (
    _INGESTED
    + ", due AS ("
    + _due_edges("history", "dependencies", "tasks")
    + "\nUNION ALL"
    + _due_edges("scoring", "dependency_inputs", "task_inputs")
    + """)
SELECT side, d.project_id, pred_task_id, succ_task_id, due_date,
       arg_max_null(status, (reported_at, report_id)) AS status,
       arg_max_null(percent_complete, (reported_at, report_id)) AS percent_complete,
       arg_max_null(actual_duration_days, (reported_at, report_id)) FILTER (WHERE status = 'finished') - any_value(planned) AS known_delay_days,
       CAST(count(report_id) AS BIGINT) AS reports
FROM due d LEFT JOIN (SELECT * FROM ingested WHERE is_valid) r
  ON r.project_id = d.project_id AND r.task_id = d.pred_task_id AND r.received_at < d.due_date
GROUP BY ALL"""
)

# Counts every crew's tasks on every single day, then joins neighbouring days with equal counts.
CREW_OVERBOOKING = _INGESTED + ", " + _LATEST + f""",
t AS (SELECT project_id, task_id, min(nullif(lower(trim(crew_name)), '')) AS crew, min(planned_start_date) AS start,
             CAST(greatest(1, ceil(coalesce(max({_nn('planned_duration_days')}), 1))) AS INTEGER) AS days
      FROM task_inputs GROUP BY ALL HAVING max({_nn('actual_duration_days')}) IS NULL),
d AS (SELECT crew, start + CAST(unnest(range(days)) AS INTEGER) AS day
      FROM t ANTI JOIN (SELECT * FROM latest WHERE actual_duration_days IS NOT NULL) l
        ON l.project_id = t.project_id AND l.task_id = t.task_id
      WHERE crew IS NOT NULL),
n AS (SELECT crew, day, count(*) AS tasks FROM d GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY crew, tasks ORDER BY day) AS INTEGER) AS run FROM n)
SELECT crew, min(day) AS first_day, max(day) AS last_day, tasks FROM r GROUP BY crew, tasks, run"""

DELAY_ORIGINS = """
WITH RECURSIVE n AS (SELECT DISTINCT project_id, task_id FROM tasks WHERE task_id IS NOT NULL),
e AS (SELECT DISTINCT d.project_id AS p, pred_task_id AS a, succ_task_id AS b FROM dependencies d
      JOIN n x ON x.project_id = d.project_id AND x.task_id = pred_task_id
      JOIN n y ON y.project_id = d.project_id AND y.task_id = succ_task_id),
-- all pairs joined by a walk; a task that reaches itself is on a cycle
reach AS (SELECT p, a AS root, b AS t FROM e UNION SELECT r.p, r.root, e.b FROM reach r JOIN e ON e.p = r.p AND e.a = r.t),
cyc AS (SELECT p, root AS t FROM reach WHERE root = t UNION SELECT r.p, r.t FROM reach r JOIN reach c ON c.p = r.p AND c.root = c.t AND c.t = r.root),
d AS (SELECT project_id AS p, task_id AS t, max(CASE WHEN isnan(task_delay_days) THEN NULL ELSE task_delay_days END) AS delay
      FROM tasks GROUP BY ALL),
l AS (SELECT * FROM d WHERE delay > 0 AND (p, t) NOT IN (SELECT p, t FROM cyc)),
c AS (SELECT l.p, l.t, l.delay, (SELECT x.t FROM e JOIN l x ON x.p = e.p AND x.t = e.a WHERE e.p = l.p AND e.b = l.t
      ORDER BY x.delay DESC, x.t LIMIT 1) AS cause FROM l),
o AS (SELECT p, t, delay, t AS origin, delay AS origin_delay, 0 AS hops FROM c WHERE cause IS NULL
      UNION ALL SELECT c.p, c.t, c.delay, o.origin, o.origin_delay, o.hops + 1 FROM c JOIN o ON o.p = c.p AND o.t = c.cause)
SELECT p AS project_id, t AS task_id, delay AS delay_days, origin AS origin_task_id, origin_delay AS origin_delay_days,
       CAST(hops AS BIGINT) AS hops FROM o"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "training_table": TRAINING_TABLE,
    "scoring_table": SCORING_TABLE,
    "fan_in_histogram": FAN_IN_HISTOGRAM,
    "row_counts": ROW_COUNTS,
    "delay_moments": DELAY_MOMENTS,
    "delay_coverage": DELAY_COVERAGE,
    "target_summary": TARGET_SUMMARY,
    "prediction_summary": PREDICTION_SUMMARY,
    "regression_metrics": REGRESSION_METRICS,
    "holdout_metrics": HOLDOUT_METRICS,
    "preview_rows": PREVIEW_ROWS,
    "root_delay_baseline": ROOT_DELAY_BASELINE,
    "task_roles": TASK_ROLES,
    "duration_estimates": DURATION_ESTIMATES,
    "predecessor_rank": PREDECESSOR_RANK,
    "delay_origins": DELAY_ORIGINS,
}
