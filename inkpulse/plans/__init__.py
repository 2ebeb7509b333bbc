"""Jobs that read a data folder and answer one question each."""
