"""Readers and parsers that turn raw feed lines into typed DataFrames.

Every parser comes in two parts: ``classify_*`` labels each raw line with the
first rule it fails (``reason`` is null for a usable line) and ``*_events`` /
``*_requests`` / ``*_samples`` keep the usable lines as typed rows.  Cheap
substring and field-count tests run before any JSON parsing or shuffle.
"""
