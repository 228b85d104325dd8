"""Jobs built from the operators: the catalog pipeline and the analyses around it."""
