"""Row-level column expressions that each take and return a ``Column``."""
