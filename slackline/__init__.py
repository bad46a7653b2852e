"""slackline: schedule-risk analytics for task-dependency data on Spark.

The library turns task and dependency tables into per-task predecessor
features, profiles them, trains and applies MLlib delay models, and computes
dependency levels, finish times and completion-time distributions for many
projects at once.  Every operator is a DataFrame -> DataFrame function; the
composite jobs live in :mod:`slackline.plans`.
"""

__version__ = "0.1.0"
