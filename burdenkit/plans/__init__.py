"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the
input tables it needs from ``data_dir`` and returns a DataFrame."""
