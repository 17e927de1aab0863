"""tidyline: batch ELT, integrity checks, document nesting and graph patterns on Spark.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame. The heavy lifting is declared with the DataFrame API so that
Catalyst can prune columns, push filters into the Parquet scans and choose
join strategies; Python only assembles plans.
"""

__version__ = "0.1.0"
