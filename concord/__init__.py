"""concord: source-to-warehouse reconciliation on Spark.

Builds layered landing, prep and serve tables, reconciles them against the
source system by counts, sums and keyed row comparison under per-environment
tolerances, runs data-quality assertions, triages discrepancies with
deterministic rules, keeps an append-only history of check results with
reports over it, and turns model metadata into lineage and data-dictionary
tables. Every operator is a DataFrame-in, DataFrame-out function that Spark
plans and runs; only sinks trigger actions.
"""

__version__ = "0.1.0"
