"""The analyses.  Each job takes ``(spark, base)``, where ``base`` is the
folder holding the input tables, and returns a DataFrame; the operator
functions next to each job take DataFrames and can be composed freely."""
