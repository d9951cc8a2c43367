"""Multi-step jobs: zone runs, incremental batches and partitioned tables."""
