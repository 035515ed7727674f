"""Statistical seismology on the current catalog: magnitudes, sequences, zones and clusters."""
