"""mixwright: sales modelling and marketing-mix analytics on Spark DataFrames.

The package is organised by what a piece of code works on:

* ``sources``   reading and writing tables (Parquet, CSV, catalog, partitioned slices);
* ``functions`` column expressions (missing-value rules, safe arithmetic, calendar labels);
* ``operators`` DataFrame -> DataFrame building blocks (series, profiling, features,
  models, evaluation, attribution);
* ``plans``     named analyses over the project tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame;
* ``streaming`` incremental maintenance of point-of-sale state.
"""

__version__ = "0.1.0"
