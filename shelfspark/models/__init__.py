"""Forecasts and learned replacements for the reports' fixed thresholds.

Every model trains on data up to a cutoff and returns its predictions alongside the actual
outcomes after it, so its accuracy can be measured on each run.
"""
