"""Spark-native feature engineering and score modelling for two-sided matches.

The package turns a scraped table of match results into one row per team and
match, derives form features from each team's earlier matches, profiles and
imputes them, and evaluates score predictors from simple baselines to linear
least squares and boosted regression trees.  Everything is expressed as
DataFrame transformations, so the same code runs on a laptop or a cluster.

Sub-packages:

- ``sources``: table loading, CSV and raw scrape-feed parsing and validation.
- ``functions``: column expressions (membership, results, repeatable randomness).
- ``operators``: DataFrame -> DataFrame steps (cleaning, reshape, history
  windows, imputation, profiling, sampling).
- ``models``: least squares and boosted trees with their evaluation.
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: incremental ingestion of scrape deliveries.
"""

__all__ = ["layout"]
