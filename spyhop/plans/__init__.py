"""End-to-end batch jobs. Each job is idempotent and writes its tables to a warehouse directory."""
