"""The results table kept current from a stream of response attempts."""
