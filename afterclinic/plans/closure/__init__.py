"""Encounter time-to-close metrics, over all weeks that have both a total and a sample size."""
