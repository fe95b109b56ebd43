"""Sources and sinks: columnar tables, CSV files, topic records and the lakehouse table."""
