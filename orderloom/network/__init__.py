"""Trading network and market basket analysis."""
