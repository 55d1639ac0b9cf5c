"""ledgerflow: validation, auditing and reporting over sales and hospital records on Spark.

Every job is a DataFrame plan over whole tables: rules attach verdict columns to change
frames, audit jobs turn change feeds into logs, aggregates and bills are grouped queries,
and streaming jobs run the same logic per micro-batch with checkpointed progress.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
