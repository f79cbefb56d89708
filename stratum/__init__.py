"""stratum: warehouse-style ELT on Spark.

Load CSV landing files, refine them into typed current-state hubs, keep
type-2 history, build star schemas and wide tables, check data quality,
mask personal data and compute revenue, booking and rating reports.

Every operator is a plain function over DataFrames (or a Structured
Streaming query), so Catalyst plans and Spark executes all the work.
"""

from stratum.session import build_session, configure, work_path

__all__ = ["build_session", "configure", "work_path"]
