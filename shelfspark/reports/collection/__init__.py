"""Collection maintenance reports: copies to withdraw or replace, and collection health."""
