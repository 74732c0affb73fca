"""Native column expressions (no Python on executors) shared by every job."""
