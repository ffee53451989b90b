"""Readers for raw tables and CSV files, and storage for intermediate and output tables."""
