"""Exchange-rate ingestion, forecasting and reporting on Apache Spark."""
