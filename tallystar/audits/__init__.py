"""Data quality audits for the source exports and the star schema."""
