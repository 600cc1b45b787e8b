"""Sources and sinks: raw tables, JSON landing, run-log tables and JDBC."""
