"""Tests for the afterclinic package."""
