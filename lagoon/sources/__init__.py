"""Sources and sinks: file readers, writers, lake landing and the catalog."""
