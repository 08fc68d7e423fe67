"""Machine learning models and statistics built from the source exports."""
