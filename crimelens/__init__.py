"""crimelens: street-crime reports and their outcomes, analysed with Spark.

Reads monthly street and outcome files, joins every report to its outcomes
into a base table, and publishes KPIs and analyses on top of it. Everything
is expressed as Spark DataFrame plans, so the same code runs on a laptop or
a cluster.
"""
