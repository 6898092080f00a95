"""Term distribution divergence between sources of the same language."""
