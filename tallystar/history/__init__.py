"""Jobs that track the change history of time entries and the allocation plan."""
