"""Runnable queries and jobs: functions of ``(spark, root)`` that read the fleet's tables
from the folder ``root``, run operators with the standard report parameters, and --
for jobs -- write snapshots and side outputs."""
