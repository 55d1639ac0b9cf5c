"""Management chains: every employee's managers at all levels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def management_chain(staff: DataFrame, employee: str = "employee_id",
                     manager: str = "manager_id") -> DataFrame:
    """One row per (employee, manager, level) on each employee's chain of managers.

    Level 1 is the direct manager. The chain stops at a NULL manager, after a manager that is
    not an employee (that id is still reported), and before anyone already on the chain,
    the employee included, so cycles end. The chains grow one level per step: the frontier
    of the last level joins the staff edges once, carrying the ids seen so far, until no
    chain grows. Each level is checkpointed to the shared checkpoint folder, so the plan
    stays short however deep the hierarchy is.
    """
    ensure_checkpoint_dir(staff.sparkSession)
    edges = staff.filter(F.col(manager).isNotNull()).select(
        F.col(employee).alias("_e"), F.col(manager).alias("_m"))
    frontier = (edges.filter(F.col("_m") != F.col("_e"))
                .select(F.col("_e").alias("employee_id"), F.col("_m").alias("manager_id"),
                        F.lit(1).alias("level"), F.array(F.col("_e")).alias("path"))
                .checkpoint())
    levels = []
    while not frontier.isEmpty():
        levels.append(frontier.drop("path"))
        seen = F.array_append(F.col("path"), F.col("manager_id"))
        frontier = (frontier.join(edges, F.col("manager_id") == F.col("_e"))
                    .filter(~F.array_contains(seen, F.col("_m")))
                    .select("employee_id", F.col("_m").alias("manager_id"),
                            (F.col("level") + 1).alias("level"), seen.alias("path"))
                    .checkpoint())
    if not levels:
        return frontier.drop("path").select("employee_id", "manager_id", F.col("level").cast("int"))
    return reduce(DataFrame.unionByName, levels).select("employee_id", "manager_id", F.col("level").cast("int"))
