"""Exploratory statistics and dashboard tables."""
