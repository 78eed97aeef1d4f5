"""lakelayers: bronze, silver and gold user-record layers as Spark DataFrame jobs."""
