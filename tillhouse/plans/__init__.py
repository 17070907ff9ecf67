"""The warehouse's jobs: dimension builds, fact loads, HR loads and analytics."""
