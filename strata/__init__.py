"""Layered (bronze / silver / gold) sales warehouse built from Spark DataFrame operators.

Sub-packages:

* ``functions`` - pure Column expressions used to cleanse and conform values.
* ``operators`` - reusable DataFrame operators (latest-row dedupe, validity ranges,
  dense surrogate keys, quality rules, graph and ranking helpers).
* ``sources``   - readers for raw tables and CSV extracts, and the staged publisher.
* ``plans``     - the CRM/ERP warehouse model and its reports, built from the above.
* ``streaming`` - Structured Streaming variants of the sales and customer loads.
"""

__version__ = "0.1.0"
