"""tillflow: load daily sales files into a keyed fact table with Spark.

Files are routed by name, header-checked, split into data lines, validated
with one reason per rejected line, deduplicated newest-first per
transaction and merged into the fact table; every input line reconciles as
loaded, rejected or superseded.
"""

__version__ = "0.1.0"
