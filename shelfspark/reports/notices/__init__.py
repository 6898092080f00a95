"""Printed letters to patrons: bills, pickup notices and overdue notices."""
