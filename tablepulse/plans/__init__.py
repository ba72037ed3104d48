"""Jobs composed from the operators: whole health check, histories, incremental state."""
