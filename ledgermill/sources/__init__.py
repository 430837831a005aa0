"""Data sources and sinks: table schemas, the warehouse, raw ERP replies, events and files."""
