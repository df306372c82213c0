"""Jobs that audit the stored tables and help resolve the findings."""
