"""Post-load maintenance of trip tables: reissues, corrections, deduplication, repartitioning and compaction."""
