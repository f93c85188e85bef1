"""Analyses of the pilot's impact.

Most of these analyses read the provider-week panel. They build it from the source, unless `panel`
is the path to a directory written by `provider_week_panel`. Adopters are the providers with an
adoption week, and the others are controls.
"""
