"""Banner-view reporting on Spark: validate view records, quarantine invalid ones and aggregate by minute."""
