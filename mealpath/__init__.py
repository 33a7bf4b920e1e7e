"""mealpath: Spark jobs for a food-ordering and delivery business.

The package turns raw exports of an ordering app (orders, lines, deliveries,
status requests, carts, feedback, users, agents and the menu) into sales,
delivery, billing and feedback reports, and applies bulk table changes such as
checkout, dispatch and order status updates.

Layout:

* ``sources``   typed scans of the raw tables, workbook and JDBC readers, sinks
* ``functions`` Column expressions (date parsing, week labels, status folding,
  delivery minutes and bands) shared by the operators
* ``operators`` DataFrame-to-DataFrame domain logic
* ``plans``     jobs of ``(spark, root)`` that load tables, run operators and
  write their outputs
* ``streaming`` Structured Streaming forms of ingestion, dispatch and status
"""

__version__ = "0.1.0"
