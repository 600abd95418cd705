"""tidemark: replicate document collections into keyed, queryable Parquet tables with Spark.

Layers, from the bottom up:

- `tidemark.functions`: zone-explicit time text and strict parsers, as column expressions.
- `tidemark.sources`: captured versions as a collection at an instant, range and day scans,
  change-history reads, and extended-JSON exports.
- `tidemark.operators`: DataFrame-to-DataFrame steps (normalization, latest per key, keyed
  merges, bulk mutations, log replay, batched delivery, drift merges, a Bloom key filter).
- `tidemark.plans`: the keyed store and its replication runs (full, incremental, day,
  recovery, retention).
- `tidemark.streaming`: the same store fed by Structured Streaming.
- `tidemark.jobs`: ready-made jobs over a folder of tables; `python -m tidemark` runs them.
"""
