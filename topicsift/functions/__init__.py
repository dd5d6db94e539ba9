"""Column expressions: text cleaning, tokens and n-grams.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""
