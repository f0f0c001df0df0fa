"""Named jobs composed from the operators, each a function of (spark, tables_dir)."""
