"""The analytical jobs, one module per dataset family.

Every public ``*(spark, data_dir, ...)`` function reads the raw tables below
``data_dir`` with declared schemas and returns a lazy DataFrame.  ``run_*`` functions
are the end-to-end jobs: they take an input folder, an output folder and parameters,
and write their tables.
"""
