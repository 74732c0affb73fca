"""Continuously maintained summaries over readings that arrive as a stream."""
