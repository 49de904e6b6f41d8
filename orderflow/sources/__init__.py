"""Sources: the message table and stream, typed records, dead letters and CSV exports read back."""
