"""Staffing plan jobs: capacity, idle time and collaboration."""
