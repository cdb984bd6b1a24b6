"""strata: landing, cleaning and keyed reporting on delivered text files, on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (landing-table
parsers, file readers, sinks), ``operators`` (filters, projections,
aggregates, co-grouping, change labels, UDF surface), ``plans`` (the jobs)
and ``streaming`` (Structured Streaming jobs).
"""
