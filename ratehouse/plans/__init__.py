"""The batch jobs that load, test and audit the warehouse."""
