"""Column-expression building blocks: rounding, normal distribution, polynomial terms."""
