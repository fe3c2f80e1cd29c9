"""Tables that Structured Streaming updates incrementally as log files arrive."""
