"""goalline: football match and goal-event analytics on Apache Spark.

The package loads raw match rows into curated Parquet tables, answers a fixed
set of match reports (league tables, team, competition, season and referee
reports), turns final scores into goal events, and parses, cleans, enriches
and summarises the goal event stream, in batch and with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame built only from
Spark's public DataFrame API, so Catalyst plans, prunes and pushes down, and the
same code runs on a laptop and on a cluster.

Layout:
    goalline.schema       canonical column lists and types
    goalline.functions    column expressions: strict parsing, rounding, JSON payloads
    goalline.sources      table readers, CSV/Parquet sinks, catalog registration
    goalline.operators    match reports, data-quality checks, goal analytics
    goalline.plans        end-to-end jobs and (spark, data_dir) entry points
    goalline.streaming    stream sources, archives, routing, clean stream, tallies
"""

__version__ = "0.1.0"
