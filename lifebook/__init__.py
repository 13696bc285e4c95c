"""lifebook: actuarial warehouse jobs for a life and critical-illness book on Spark.

The package lands the insurer's relational extracts, builds the premium factor
grid (sex x payment term x issue age x policy year), attaches mortality and
critical-illness rates, projects in-force and healthy lives with exact decimal
recurrences, and runs the claims, surrender and policy analytics that sit on
top of those tables.

Layout:

* ``functions``  column expressions: date parsing, text folding, decimal rules
* ``sources``    landing tables, delimited text, JDBC snapshots, warehouse sinks
* ``operators``  DataFrame -> DataFrame building blocks (grid, rates, folds, ...)
* ``plans``      end-to-end jobs, each callable as ``job(spark, source_dir)``
* ``streaming``  Structured Streaming jobs over arriving claims and policies
"""

from lifebook.assumptions import Assumptions, Product

__all__ = ["Assumptions", "Product"]
