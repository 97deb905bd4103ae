"""Transport-level jobs for logs and topics, independent of their content."""
