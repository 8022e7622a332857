"""End-to-end jobs: each reads stored tables and returns (or stores) a result."""
