"""End-to-end jobs. They read their paths from a settings file and share state only through persisted files."""
