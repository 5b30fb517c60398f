"""Structured Streaming jobs: the same steps as the batch jobs, run incrementally with
checkpoints, one ``availableNow`` run per refresh."""
