"""Graph, finish-time and completion-risk queries over the scoring projects.

The graph of a side is built from its task table (nodes) and its dependency
table (distinct edges with two known ends).  Tasks on or downstream of a
cycle are left out of every finish-time computation; ``cycle_audit`` and
``graph_validation`` report them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, TypeVar

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.functions.columns import floor_one
from slackline.operators import crew_cost, graph, origins, schedule
from slackline.plans import inputs
from slackline.session import checkpoint_root, cut_lineage
from slackline.sources.tables import write_table


@dataclass
class SideGraph:
    nodes: DataFrame
    edges: DataFrame
    levels: DataFrame  # acyclic nodes with their level
    cyclic: DataFrame  # nodes on or downstream of a cycle
    cyclic_edges: DataFrame

    @property
    def kept_edges(self) -> DataFrame:
        """Edges among acyclic nodes (their predecessors are acyclic too)."""
        return self.edges.join(
            self.levels.select("project_id", F.col("task_id").alias("succ_task_id")),
            ["project_id", "succ_task_id"],
            "left_semi",
        )


def side_graph(tasks: DataFrame, edges: DataFrame) -> SideGraph:
    """Nodes, edges and peeled levels of one side's task graph."""
    nodes = graph.graph_nodes(tasks)
    e = graph.graph_edges(edges, nodes)
    levels, cyclic, cyclic_edges = graph.peel(nodes, e)
    return SideGraph(nodes, e, cut_lineage(levels), cut_lineage(cyclic), cyclic_edges)


T = TypeVar("T")

# Levels of a side are computed once per session and input state: every
# finish-time query of the session reuses the checkpointed result.
_GRAPHS: dict[tuple[str, str, str], SideGraph] = {}


def _cached_graph(spark: SparkSession, data_dir: str, side: str) -> SideGraph:
    names = ["task_inputs", "dependency_inputs"] if side == "scoring" else ["tasks", "dependencies"]
    key = (spark.sparkContext.applicationId, side, f"{data_dir}:{inputs.fingerprint(spark, data_dir, names)}")
    if key not in _GRAPHS:
        if side == "scoring":
            tasks, edges = inputs.scoring_tasks(spark, data_dir), inputs.scoring_edges(spark, data_dir)
        else:
            tasks, edges = inputs.history_tasks(spark, data_dir), inputs.history_edges(spark, data_dir)
        _GRAPHS[key] = side_graph(tasks, edges)
    return _GRAPHS[key]


def clear_cached_graphs() -> None:
    _GRAPHS.clear()


def on_both_sides(
    spark: SparkSession, data_dir: str, work: Callable[[str, SideGraph], T]
) -> dict[str, T]:
    """``work(side, graph)`` for the history and the scoring graph, run concurrently.

    A side's graph loops are chains of small dependent jobs whose steps are
    bound by job latency, not data, and the two sides share nothing, so they
    are submitted from two driver threads and the scheduler interleaves their
    stages.  The first error of either side is raised.
    """
    checkpoint_root(spark)
    results: dict[str, T] = {}
    errors: list[BaseException] = []

    def run(side: str) -> None:
        try:
            results[side] = work(side, _cached_graph(spark, data_dir, side))
        except BaseException as exc:
            errors.append(exc)

    threads = [InheritableThread(target=run, args=(side,)) for side in ("history", "scoring")]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results


def scoring_graph(spark: SparkSession, data_dir: str) -> SideGraph:
    return _cached_graph(spark, data_dir, "scoring")


def history_graph(spark: SparkSession, data_dir: str) -> SideGraph:
    return _cached_graph(spark, data_dir, "history")


# ---------------------------------------------------------------- structure
def task_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = graph.graph_nodes(inputs.scoring_tasks(spark, data_dir))
    edges = graph.graph_edges(inputs.scoring_edges(spark, data_dir), nodes)
    return graph.task_roles(nodes, edges)


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    g = scoring_graph(spark, data_dir)
    return g.levels.unionByName(g.cyclic.withColumn("level", F.lit(None).cast("long")))


def _audit(g: SideGraph, side: str) -> DataFrame:
    on = graph.on_cycle_tasks(g.cyclic_edges).withColumn("_on", F.lit(True))
    return g.cyclic.join(on, graph.NODE_KEY, "left").select(
        F.lit(side).alias("side"),
        *graph.NODE_KEY,
        F.coalesce(F.col("_on"), F.lit(False)).alias("on_cycle"),
    )


def cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks on or downstream of a cycle, for history and scoring projects."""
    audits = on_both_sides(spark, data_dir, lambda side, g: _audit(g, side))
    return audits["history"].unionByName(audits["scoring"])


def project_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, edges, roots, widest fan-in, depth and cyclic tasks per project."""
    g = scoring_graph(spark, data_dir)
    roles = graph.task_roles(g.nodes, g.edges)
    per_node = roles.join(g.levels, graph.NODE_KEY, "left").join(
        g.cyclic.withColumn("_cyc", F.lit(1)), graph.NODE_KEY, "left"
    )
    agg = per_node.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("in_degree").alias("edges"),
        F.count_if(F.col("is_root")).alias("roots"),
        F.max("in_degree").alias("max_fan_in"),
        (F.max("level") + 1).alias("depth"),
        F.count("_cyc").alias("cyclic_tasks"),
    )
    return agg.select(
        "project_id",
        *[F.col(c).cast("long").alias(c) for c in ("tasks", "edges", "roots", "max_fan_in", "depth", "cyclic_tasks")],
    )


def delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every late history task with the task where its delay began and the causes between.

    Tasks on or downstream of a cycle are left out.
    """
    g = history_graph(spark, data_dir)
    delays = inputs.history_tasks(spark, data_dir).groupBy("project_id", "task_id").agg(F.max("task_delay_days").alias("delay_days"))
    return origins.delay_origins(delays.join(g.levels, ["project_id", "task_id"], "left_semi"), g.kept_edges)


def crew_overrun_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much sooner each finished project would have ended had one crew kept to its planned durations."""
    g = history_graph(spark, data_dir)
    return crew_cost.crew_overrun_cost(crew_cost.task_days(inputs.history_tasks(spark, data_dir)), g.levels, g.kept_edges)


# ------------------------------------------------------------ finish times
def duration_estimates_frame(task_inputs: DataFrame, spread: float | None = None) -> DataFrame:
    """Duration max(1, planned + delay) and spread max(1, 0.2|delay| + 0.1 planned).

    The delay is actual - planned, 0 when either is unknown; both results
    are null when planned days are unknown.  A fixed ``spread`` (such as a
    delay model's RMSE) replaces the rule-of-thumb spread.
    """
    planned = F.col("planned_duration_days")
    actual = F.col("actual_duration_days")
    delay = F.coalesce(actual - planned, F.lit(0.0))
    rows = task_inputs.select("project_id", "task_id", "planned_duration_days", "actual_duration_days").distinct()
    return rows.select(
        "project_id",
        "task_id",
        "planned_duration_days",
        "actual_duration_days",
        floor_one(planned + delay).alias("duration"),
        (
            floor_one(F.lit(0.2) * F.abs(delay) + F.lit(0.1) * planned)
            if spread is None
            else floor_one(F.when(planned.isNotNull(), F.lit(float(spread))))
        ).alias("spread"),
    )


def duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_estimates_frame(inputs.scoring_tasks(spark, data_dir))


def _scenario_finishes(spark: SparkSession, data_dir: str, g: SideGraph) -> DataFrame:
    durations = schedule.scenario_durations(g.levels, inputs.scenarios(spark, data_dir))
    return schedule.earliest_finish(durations, g.levels, g.kept_edges)


def earliest_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest start and finish of every kept scoring task in every scenario."""
    return _scenario_finishes(spark, data_dir, scoring_graph(spark, data_dir))


def project_makespan(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.project_makespan(earliest_finish(spark, data_dir))


def makespan_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.makespan_risk(project_makespan(spark, data_dir))


def makespan_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.makespan_quantiles_approx(project_makespan(spark, data_dir))


def critical_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slack and critical flag of every kept task in every scenario."""
    g = scoring_graph(spark, data_dir)
    finishes = _scenario_finishes(spark, data_dir, g)
    return schedule.critical_tasks(finishes, g.levels, g.kept_edges)


def critical_path_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each scoring task is critical across its project's scenarios."""
    return schedule.critical_frequency(critical_tasks(spark, data_dir))


def point_makespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makespan from estimated durations, with the number of kept tasks."""
    g = scoring_graph(spark, data_dir)
    est = duration_estimates_frame(inputs.scoring_tasks(spark, data_dir))
    durations = schedule.single_durations(g.levels, est, F.col("duration"))
    finishes = schedule.earliest_finish(durations, g.levels, g.kept_edges)
    return finishes.groupBy("project_id").agg(
        F.count(F.lit(1)).cast("long").alias("tasks"), F.max("finish").alias("makespan")
    )


def scenario_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's makespan against the makespan of the planned durations."""
    g = scoring_graph(spark, data_dir)
    makespans = schedule.project_makespan(_scenario_finishes(spark, data_dir, g))
    planned = schedule.single_durations(
        g.levels,
        inputs.scoring_tasks(spark, data_dir),
        F.coalesce(floor_one(F.col("planned_duration_days")), F.lit(1.0)),
    )
    plan = (
        schedule.earliest_finish(planned, g.levels, g.kept_edges)
        .groupBy("project_id")
        .agg(F.max("finish").alias("planned_makespan"))
    )
    return makespans.join(plan, "project_id").select(
        "project_id",
        "scenario_id",
        "makespan",
        "planned_makespan",
        (F.col("makespan") - F.col("planned_makespan")).alias("delta"),
    )


def project_risk_ranking(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` projects by makespan risk, with their codes and names."""
    from pyspark.sql import Window

    risk = makespan_risk(spark, data_dir)
    best = risk.orderBy(F.col("risk").desc(), F.col("project_id").asc()).limit(top)
    names = inputs.projects(spark, data_dir).select("project_id", "project_code", "project_name")
    ranked = best.join(names.dropDuplicates(["project_id"]), "project_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("risk").desc(), F.col("project_id").asc()))
    return ranked.select(
        rank.cast("long").alias("rank"),
        "project_id",
        "project_code",
        "project_name",
        "mean",
        "p95",
        "risk",
    )


def _acyclic_project_forecast(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    g = scoring_graph(spark, data_dir)
    cyclic_projects = g.cyclic.select("project_id").distinct()
    levels = g.levels.join(cyclic_projects, "project_id", "left_anti")
    durations = schedule.scenario_durations(levels, inputs.scenarios(spark, data_dir))
    finishes = schedule.earliest_finish(durations, levels, g.kept_edges.join(cyclic_projects, "project_id", "left_anti"))
    risk = schedule.makespan_risk(schedule.project_makespan(finishes))
    forecast = risk.select(
        "project_id",
        F.col("mean").alias("pred_makespan_mean"),
        F.col("p50").alias("pred_makespan_p50"),
        F.col("p95").alias("pred_makespan_p95"),
    )
    return forecast, cyclic_projects


def project_makespan_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion-time distribution per scoring project with scenarios.

    Projects whose graph has a cycle are left out.
    """
    return _acyclic_project_forecast(spark, data_dir)[0]


def project_forecast_job(spark: SparkSession, data_dir: str, output_path: str, excluded_path: str) -> tuple[str, str]:
    """Write the project forecast table and the projects left out for cycles."""
    forecast, cyclic = _acyclic_project_forecast(spark, data_dir)
    write_table(forecast, output_path, sort_by=["project_id"])
    write_table(cyclic, excluded_path, sort_by=["project_id"])
    return output_path, excluded_path
