"""leadflow: email-marketing funnel analytics on Spark.

Raw lead records and monthly goals go in; a cleaned lead table (silver), a
data-contract gate, a daily delivery table of stage counts against goals
(gold), business rankings and CSV exports come out.  Every step is a plain
function from DataFrame to DataFrame built from Spark built-ins, so Catalyst
plans each job as a whole.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
