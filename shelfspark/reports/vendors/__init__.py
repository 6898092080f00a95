"""Reports on vendor encumbrances and spending, and the budget ledger that tracks them."""
