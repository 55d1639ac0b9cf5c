"""Jobs over the sales and hospital tables.

Each module holds DataFrame-level functions (tables in, DataFrame out) and job functions
taking ``(spark, data_dir)`` that read the tables below ``data_dir`` and run them.
"""
