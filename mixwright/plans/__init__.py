"""Named analyses over the project tables. Each public function takes
``(spark, data_dir)`` and returns a DataFrame."""
