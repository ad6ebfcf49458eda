"""storepulse: daily retail scorecards on Spark.

Reads point-of-sale sales, product lines, daily targets and the store and
employee masters, and builds each store's and employee's results for a report
date, its month to date and the same span of the previous month, their report
cards and a delivery outbox.  Every step is a DataFrame transformation, so the
work is planned by Catalyst and runs wherever the session runs.
"""

from storepulse.config import ReportParams, TRACKED_PRODUCTS

__all__ = ["ReportParams", "TRACKED_PRODUCTS"]
