"""Jobs that write the warehouse: full build, daily refresh and incremental merge."""
