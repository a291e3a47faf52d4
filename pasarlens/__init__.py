"""Marketplace listing analytics on Spark.

Turns landed marketplace listing records into a curated product table and
answers demand, price, geography, specification and trend questions over it.
Every job is a plain ``DataFrame -> DataFrame`` function (see ``operators``),
with readers and writers in ``sources``, column expressions in ``functions``,
multi-step batch jobs in ``plans`` and Structured Streaming jobs in
``streaming``. ``pasarlens.jobs`` wires them to the standard table layout.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
