"""Jobs, one module per business area.  Each job takes ``(spark, data_dir)``
plus keyword parameters and returns a DataFrame; transformation helpers take
and return DataFrames so they can be reused and tested on built rows."""
