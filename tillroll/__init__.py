"""tillroll: commerce analytics on Spark.

Raw order, clickstream, checkout, payment and marketing tables are staged, kept as
history, loaded incrementally or as a stream, and turned into dimensions, facts,
marts, metrics, data checks and dashboard queries. Every model is a function from
DataFrames to a DataFrame; Spark plans and runs the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
