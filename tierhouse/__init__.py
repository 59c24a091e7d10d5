"""tierhouse: a layered (bronze / silver / gold) sales warehouse built on Spark DataFrames.

Raw extracts from a CRM and an ERP system are loaded into typed raw tables, cleaned into
conformed tables by reusable operators, checked by data-quality rules, and joined into
dimensions, a sales fact and analytical reports.
"""

__version__ = "0.1.0"
