"""Input readers and table management on shared storage."""
