"""Approximate profiling of the raw activity log using bounded-size sketches."""
