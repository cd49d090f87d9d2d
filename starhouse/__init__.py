"""starhouse: a Spark warehouse that turns raw CRM and ERP extracts into a star schema.

Layers: ``sources`` reads and writes tables, ``functions`` holds column
builders, ``operators`` reusable DataFrame transformations, ``plans`` the
bronze, silver and gold datasets, checks and reports, and ``streaming`` the
incremental sales and customer jobs.
"""

__version__ = "0.1.0"
