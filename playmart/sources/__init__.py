"""Sources and sinks: input files, stored tables and relational databases."""
