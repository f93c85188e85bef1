"""DataFrame transformations shared by the reports, analyses, jobs and streams."""
