"""casepanel: Spark jobs for regional daily case-count panels.

Raw district report sheets (a table of text cells, or a folder of
spreadsheet workbooks) are cleaned into a typed date-by-district panel,
which is rolled up into daily and monthly trends, latest-day district
snapshots, rankings, risk-level distributions, map-ready tables and a
one-row KPI overview.  Every operator is a plain function from
DataFrame to DataFrame (or Column to Column), so the whole pipeline is
one lazy plan that Catalyst optimises and Spark runs distributed.
"""

__version__ = "0.1.0"
