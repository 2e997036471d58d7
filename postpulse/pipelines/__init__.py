"""Write pipelines shared by batch and streaming jobs: collection, loading, backfill and compaction."""
