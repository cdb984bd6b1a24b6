"""Landing-table parsers, file readers and sinks."""
