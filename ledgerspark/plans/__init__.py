"""Jobs: read the exported tables under a root folder, run the operators and
return (or write) the result.  Each takes ``(spark, root)``."""
