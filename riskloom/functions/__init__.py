"""Row-level calculations, written as Spark SQL expressions over column names."""
