"""Store maintenance: incremental batches, table listings, version diffs and compaction."""
