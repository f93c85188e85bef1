"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

`spans` defines the patterns, `detector` classifies ambiguous matches, and `examples` generates
synthetic training data for users without labelled texts. All of it runs as Spark expressions.
"""
