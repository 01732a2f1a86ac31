"""Alert rule replay over stored telemetry, and reporting on the resulting incidents."""
