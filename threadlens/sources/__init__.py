"""Sources and sinks: landing, listings, planted defects, the table store, upserts."""
