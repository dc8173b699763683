"""The five analyses, each built from the operators: epidemic, housing, sales, film and clinic."""
