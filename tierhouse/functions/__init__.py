"""Column-expression rules (text, codes, dates, measures) built from Spark built-ins."""
