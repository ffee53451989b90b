"""The star schema: dimensions, facts, loads, integrity checks and OLAP reports."""
