"""Jobs: read the tables under a directory, run reports, and write where a job stores results."""
