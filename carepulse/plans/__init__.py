"""Jobs that read the raw tables from a folder and run one operator or a suite."""
