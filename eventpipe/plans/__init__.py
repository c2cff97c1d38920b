"""Ready-made jobs over the feed tables of one data folder.

Each public job takes ``(spark, base)``, where ``base`` is the folder holding
``<table>.parquet``, and returns a DataFrame; the streaming forms of the same
logic live beside them and take DataFrames.
"""
