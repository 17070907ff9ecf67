"""tillhouse: a retail chain's data warehouse and its analytics, written as Spark jobs.

The package loads point-of-sale, purchasing and workforce sources, cleans and
de-duplicates them, keeps the history of products, vendors, staff and checkout
devices, builds star-schema facts, and answers the chain's business questions
over them.  Every job is a function from a SparkSession and a source folder to
a DataFrame; the building blocks underneath are functions from DataFrames to
DataFrames.

Layout:
  sources    declared schemas and readers (Parquet extracts, HR CSV files,
             overtime workbooks, JDBC slices)
  functions  column expressions shared by the jobs (text cleaning, keys, dates)
  operators  reusable relational building blocks (history, as-of joins, spines,
             top-k, baskets, partition rewrites)
  plans      the jobs themselves: dimensions, fact loads, HR loads, analytics,
             multidimensional reports, models and the nightly refresh
  streaming  Structured Streaming ingest and windowed reports
"""

from tillhouse.session import get_session, work_root

__all__ = ["get_session", "work_root"]
