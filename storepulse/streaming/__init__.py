"""Streaming jobs: daily totals and the live scorecard kept current from the sales stream."""
