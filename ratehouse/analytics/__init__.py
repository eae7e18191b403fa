"""Read-only reports over the raw log, staging and the star schema."""
