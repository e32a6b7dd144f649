"""Query plans: each public function takes (spark, folder) -- a folder of raw
tables -- and returns the DataFrame of one report or job result.  They
compose operators lazily; Spark plans and runs the whole chain."""
