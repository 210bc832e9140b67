"""Entry points: each takes ``(spark, base_dir)``, reads the input tables below
``base_dir`` and returns the result as a lazy DataFrame."""
