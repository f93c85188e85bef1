"""Provider workload in the health record system, in total and outside scheduled hours."""
