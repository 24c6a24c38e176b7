"""Sources and sinks: delivered CSV feed files, warehouse publishing and JDBC."""
