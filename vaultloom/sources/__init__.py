"""Sources and sinks: input tables, published state, raw API responses and Markdown trees."""
