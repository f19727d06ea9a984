"""stockflow: retail stock, sales and back-office jobs as Spark DataFrame plans.

Sub-packages:

- ``sources``: typed scans of the retail tables, the request log and sinks.
- ``functions``: shared column expressions, validation rules and key assignment.
- ``operators``: DataFrame-to-DataFrame operators (reports, listings, batches,
  alerts, postings, master-data changes, audits).
- ``plans``: named jobs that read a data folder and run operators.
- ``streaming``: Structured Streaming versions of the intake and posting jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
