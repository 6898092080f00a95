"""Tests for shelfspark. All patrons, addresses and log messages are synthetic."""
