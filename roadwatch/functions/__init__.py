"""Column builders: time bucketing, report aggregates and text decoding helpers."""
