"""The three recurring reports: hourly activity, chart closure and ambient tool utilization."""
