"""Exact and near-duplicate document detection and removal."""
