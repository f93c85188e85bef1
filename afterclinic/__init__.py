"""Clinician workload reports and ambient-documentation pilot evaluation on Spark."""

from afterclinic.study import PILOT, Period, Study

__all__ = ["PILOT", "Period", "Study"]
