"""DataFrame transformations.

Every statistic takes its grouping columns as ``by``, so the same code supports per-batch backfills, cohort
comparisons and streaming micro-batches.
"""
