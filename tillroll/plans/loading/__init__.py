"""Jobs that ingest delivered data into tables and keep those tables up to date."""
