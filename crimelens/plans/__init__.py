"""Multi-step jobs: publishing the tables, incremental merges and read queries."""
