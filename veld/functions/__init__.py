"""Column expressions shared by the jobs: text cleanup, time buckets, tariffs and money text."""
