"""ampgrid: electricity-market analytics on Spark.

Raw provider documents (XML, zipped XML) become typed price and generation
time series; those become renewable share, daily price statistics, a star
schema with its data checks, and the analyses built on them (cheapest hours,
price/renewable effect, negative prices, spreads, gaps, forecasts).

Layout:
  sources/    readers and writers at the edges (tables, landed files, landing)
  functions/  column expressions shared by operators (codes, time, rounding)
  operators/  DataFrame -> DataFrame building blocks
  plans/      jobs that read the input tables and compose operators
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
