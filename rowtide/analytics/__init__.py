"""Claims analytics on top of the CDC tables: operations, finance, payment integrity and models."""
