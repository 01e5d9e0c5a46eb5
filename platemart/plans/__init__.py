"""Jobs that write data: ingestion, star-schema loads, maintenance and exports."""
