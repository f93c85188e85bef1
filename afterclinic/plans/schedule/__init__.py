"""Provider schedules and appointment availability."""
