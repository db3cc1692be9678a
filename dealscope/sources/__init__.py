"""Typed scans of the review tables, the raw export parser and table sinks."""
