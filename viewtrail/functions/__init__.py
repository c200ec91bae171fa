"""Column expressions shared by all jobs. They run entirely in the JVM and never raise on bad data."""
