"""Multi-step jobs: the full historical reset, single-dataset loads and the queue worker."""
