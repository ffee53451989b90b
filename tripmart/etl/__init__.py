"""Cleaning of raw bus, rail and air records and of forecast requests."""
