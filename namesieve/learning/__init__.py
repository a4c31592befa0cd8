"""Thresholds and models fitted to analyst verdicts and watchlist data."""
