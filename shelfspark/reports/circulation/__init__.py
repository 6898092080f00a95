"""Circulation reports: borrower counts by branch and time, and the items checked out."""
