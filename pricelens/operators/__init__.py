"""DataFrame operators of the valuation workflow."""
