"""Column expressions shared by all layers, independent of the session time zone and ANSI mode."""
