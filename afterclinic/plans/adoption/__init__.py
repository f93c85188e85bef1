"""Adoption and retention queries for the documentation tool.

These queries count pilot encounters that have a provider, whether on the roster or not. An
adopter is a provider who used the tool in at least one of them.
"""
