"""Batch warehouse jobs for an advertising-delivery funnel, written as Spark DataFrame plans.

The package turns a day-partitioned log of ad-delivery sessions into detail tables
(customers, exposures, clicks, registrations), daily reports and cubes over them,
data-quality audits, session and device analytics, and backfills that store each output
partitioned by day.  Every job is a function from DataFrames (or table paths) to a
DataFrame.  Most are lazy plans; jobs that must materialize something first (storage,
checkpoints that cut lineage, iterative clustering, model fitting, a parameter read from
the data such as the latest day) run those Spark actions themselves.

Layout:
    sources/    reading the raw tables with declared schemas, ingest, day-partitioned sinks
    functions/  column expressions: payload fields, id-card demographics, age bands, days
    operators/  reusable table operators: funnel filters, joins, measures, cubes, top-k,
                first-row picks, gap sessionization, connected components
    plans/      the jobs themselves, one module per subject area
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["schema"]
