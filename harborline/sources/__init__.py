"""Sources and sinks: landing files (CSV / multi-line JSON) and stored layer tables."""
