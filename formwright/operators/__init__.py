"""DataFrame operators that validate, decompose, rejoin, repair and profile tables.

Unless documented otherwise, equality is null-safe, strings are compared exactly, and duplicate
rows count once.
"""
