"""aqar: property-market analytics on Spark.

Validates and cleans quarterly transaction statistics and development-project
records, then computes market, supply, developer, statistical and model outputs
as DataFrame transforms. Every public transform takes and returns DataFrames;
jobs in ``aqar.plans`` read the raw tables from a folder and compose them.
"""

__version__ = "0.1.0"
