"""Analytical reports built on the core models, one module per subject area.

Each report consists of two functions. The entry point is named after the report and takes
``(spark, source)``, where ``source`` is a directory of raw exports or a refreshed warehouse. It
delegates to the DataFrame transformation defined below it.
"""
