"""Reports on logged hours by client, project and person."""
