"""Feature jobs and reports composed from sources and operators."""
