"""DataFrame transformations: the Bronze, Silver and Gold layers, event processing and helpers."""
