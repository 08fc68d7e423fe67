"""Jobs that ingest exports and build, load and maintain the star schema."""
