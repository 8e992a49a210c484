"""Exact joins, rankings, windows and quantiles that stay distributed under heavy key skew."""
