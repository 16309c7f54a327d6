"""Operations of a training-data pipeline over text, chat and vector tables.

Each module holds one operator with its general interface and the thin query that applies
it to a folder of tables. Operators take DataFrames and column names; queries take
``(spark, data_dir)``.
"""
