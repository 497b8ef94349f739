"""Apply record corrections and propagate them to downstream tables."""
