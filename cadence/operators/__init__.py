"""Generic table operators: conforming, joins, de-duplication, keys, sinks and checks."""
