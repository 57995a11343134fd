"""Report tables as DataFrame transformations over all portfolios and dates at once."""
