"""Scalar expressions built as Spark SQL strings.

Each function takes SQL fragments and returns a SQL expression. A feature plan has thousands of terms,
and a SQL string needs a single JVM call, whereas ``Column`` arithmetic needs several per term.
"""
