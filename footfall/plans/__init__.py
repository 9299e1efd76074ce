"""Multi-step jobs that keep the stored tables up to date. All jobs are idempotent."""
