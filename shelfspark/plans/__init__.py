"""Multi-job orchestration and shared settings."""
