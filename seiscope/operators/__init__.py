"""Reusable DataFrame operators: metrics, buckets, series, upserts, message and feed decoding,
text analysis, ranking, fuzzy expansion and composable search clauses."""
